-- Counts of the annotation table's known defects, one row per check.
SELECT 'rows' AS "check", count(*)::BIGINT AS n FROM ratings
UNION ALL SELECT 'items', count(DISTINCT id)::BIGINT FROM ratings
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'repeated_rater_rows', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT id, rater_id FROM ratings))
UNION ALL SELECT 'null_subreddit', count(*) FILTER (WHERE subreddit IS NULL)::BIGINT FROM ratings
UNION ALL SELECT 'null_text', count(*) FILTER (WHERE text IS NULL)::BIGINT FROM ratings
UNION ALL SELECT 'null_label_rows', count(*) FILTER (WHERE admiration IS NULL OR amusement IS NULL OR anger IS NULL OR annoyance IS NULL OR approval IS NULL OR caring IS NULL OR confusion IS NULL OR curiosity IS NULL OR desire IS NULL OR disappointment IS NULL OR disapproval IS NULL OR disgust IS NULL OR embarrassment IS NULL OR excitement IS NULL OR fear IS NULL OR gratitude IS NULL OR grief IS NULL OR joy IS NULL OR love IS NULL OR nervousness IS NULL OR optimism IS NULL OR pride IS NULL OR realization IS NULL OR relief IS NULL OR remorse IS NULL OR sadness IS NULL OR surprise IS NULL OR neutral IS NULL)::BIGINT FROM ratings
UNION ALL SELECT 'bad_indicator_rows', count(*) FILTER (WHERE (admiration IS NOT NULL AND admiration NOT IN (0, 1)) OR (amusement IS NOT NULL AND amusement NOT IN (0, 1)) OR (anger IS NOT NULL AND anger NOT IN (0, 1)) OR (annoyance IS NOT NULL AND annoyance NOT IN (0, 1)) OR (approval IS NOT NULL AND approval NOT IN (0, 1)) OR (caring IS NOT NULL AND caring NOT IN (0, 1)) OR (confusion IS NOT NULL AND confusion NOT IN (0, 1)) OR (curiosity IS NOT NULL AND curiosity NOT IN (0, 1)) OR (desire IS NOT NULL AND desire NOT IN (0, 1)) OR (disappointment IS NOT NULL AND disappointment NOT IN (0, 1)) OR (disapproval IS NOT NULL AND disapproval NOT IN (0, 1)) OR (disgust IS NOT NULL AND disgust NOT IN (0, 1)) OR (embarrassment IS NOT NULL AND embarrassment NOT IN (0, 1)) OR (excitement IS NOT NULL AND excitement NOT IN (0, 1)) OR (fear IS NOT NULL AND fear NOT IN (0, 1)) OR (gratitude IS NOT NULL AND gratitude NOT IN (0, 1)) OR (grief IS NOT NULL AND grief NOT IN (0, 1)) OR (joy IS NOT NULL AND joy NOT IN (0, 1)) OR (love IS NOT NULL AND love NOT IN (0, 1)) OR (nervousness IS NOT NULL AND nervousness NOT IN (0, 1)) OR (optimism IS NOT NULL AND optimism NOT IN (0, 1)) OR (pride IS NOT NULL AND pride NOT IN (0, 1)) OR (realization IS NOT NULL AND realization NOT IN (0, 1)) OR (relief IS NOT NULL AND relief NOT IN (0, 1)) OR (remorse IS NOT NULL AND remorse NOT IN (0, 1)) OR (sadness IS NOT NULL AND sadness NOT IN (0, 1)) OR (surprise IS NOT NULL AND surprise NOT IN (0, 1)) OR (neutral IS NOT NULL AND neutral NOT IN (0, 1)))::BIGINT FROM ratings
UNION ALL SELECT 'multi_group_items', count(*)::BIGINT FROM (SELECT id FROM ratings GROUP BY id HAVING count(DISTINCT subreddit) >= 2)
UNION ALL SELECT 'unassigned_items', (SELECT count(DISTINCT id) FROM ratings)
    - (SELECT count(DISTINCT id) FROM ratings WHERE subreddit IN (SELECT subreddit FROM group_clusters WHERE k = 4))
