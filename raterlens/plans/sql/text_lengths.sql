-- Code-point and Unicode-whitespace word lengths of each distinct (item, text).
SELECT comment_id, text, length(text)::BIGINT AS char_len,
       len(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS word_len
FROM (SELECT DISTINCT id AS comment_id, text FROM ratings)
