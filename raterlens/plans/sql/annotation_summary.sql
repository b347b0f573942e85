-- One-row profile of the annotation table.
SELECT count(*)::BIGINT AS n_rows,
       count(DISTINCT id)::BIGINT AS n_items,
       count(DISTINCT rater_id)::BIGINT AS n_raters,
       count(DISTINCT subreddit)::BIGINT AS n_groups,
       count(*)::DOUBLE / count(DISTINCT id) AS mean_rows_per_item,
       100.0 * count(*) FILTER (WHERE example_very_unclear) / count(*) AS unclear_pct,
       count(*) FILTER (WHERE neutral = 1)::BIGINT AS neutral_rows,
       count(*) FILTER (WHERE NOT (coalesce(admiration <> 0, false) OR coalesce(amusement <> 0, false) OR coalesce(anger <> 0, false) OR coalesce(annoyance <> 0, false) OR coalesce(approval <> 0, false) OR coalesce(caring <> 0, false) OR coalesce(confusion <> 0, false) OR coalesce(curiosity <> 0, false) OR coalesce(desire <> 0, false) OR coalesce(disappointment <> 0, false) OR coalesce(disapproval <> 0, false) OR coalesce(disgust <> 0, false) OR coalesce(embarrassment <> 0, false) OR coalesce(excitement <> 0, false) OR coalesce(fear <> 0, false) OR coalesce(gratitude <> 0, false) OR coalesce(grief <> 0, false) OR coalesce(joy <> 0, false) OR coalesce(love <> 0, false) OR coalesce(nervousness <> 0, false) OR coalesce(optimism <> 0, false) OR coalesce(pride <> 0, false) OR coalesce(realization <> 0, false) OR coalesce(relief <> 0, false) OR coalesce(remorse <> 0, false) OR coalesce(sadness <> 0, false) OR coalesce(surprise <> 0, false) OR coalesce(neutral <> 0, false)))::BIGINT AS empty_rows
FROM ratings
