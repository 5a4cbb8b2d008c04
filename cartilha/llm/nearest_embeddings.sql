WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.x * other.x)::BIGINT AS score
    FROM components AS query JOIN components AS other ON query.axis = other.axis AND query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
