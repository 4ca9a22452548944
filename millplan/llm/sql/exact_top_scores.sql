-- This holds for vectors whose scores stay below 2^53, up to which doubles are exact.
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
  SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
  FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
  WHERE asked.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score,
       NULL::VARCHAR AS wide_score
FROM scores
QUALIFY rank <= 5
