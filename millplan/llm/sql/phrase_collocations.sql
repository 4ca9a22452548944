WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), places AS (
  SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
  FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), totals AS (
  SELECT lang, count(*) AS n FROM places GROUP BY lang
), counts AS (
  SELECT lang, words[place:place + more] AS words, count(*) AS f
  FROM (SELECT *, unnest([0, 1, 2, 3]) AS more FROM places)
  WHERE place + more <= len(words)
  GROUP BY 1, 2
), candidates AS (
  SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), weakest AS (
  SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, (2000000 * a::HUGEINT // (head.f + tail.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS cuts
  JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
  JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
WHERE NOT EXISTS (
  FROM candidates AS longer
  WHERE longer.lang = weakest.lang AND longer.phrase != weakest.phrase AND 100 * longer.a >= 80 * weakest.a
    AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
)
QUALIFY rank <= 2000
