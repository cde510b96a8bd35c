"""Expected-result SQL (DuckDB) for the knowledge-base jobs, used by the tests."""

DOCUMENT_SCAN_SQL = r"""
SELECT path AS doc_id, regexp_replace(decode(content), '\r\n|\r', chr(10), 'g') AS text,
       CAST(length(regexp_replace(decode(content), '\r\n|\r', chr(10), 'g')) AS BIGINT) AS n_chars
FROM runbook_files WHERE content IS NOT NULL AND try(decode(content)) IS NOT NULL
"""

EMBED_TEXT_SQL = r"""
WITH b AS (
  SELECT query_id, query_text,
         list_transform(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'),
                        lambda t: CAST(('0x' || left(md5(t), 8))::UBIGINT % 64 AS INTEGER)) AS buckets
  FROM rag_queries)
SELECT query_id,
       CASE WHEN query_text IS NOT NULL THEN
         CAST(list_transform(range(64), lambda i: len(list_filter(buckets, lambda x: x = i))) AS FLOAT[]) END AS embedding
FROM b
"""

COLLECTION_SCAN_SQL = r"""
WITH m AS (
  SELECT k.id, c.name, c.cmetadata AS ccm, k.document, k.embedding, k.cmetadata AS cm,
         CASE WHEN json_valid(k.cmetadata) AND json_type(k.cmetadata) = 'OBJECT' THEN k.cmetadata END AS obj
  FROM vector_chunks k JOIN vector_collections c USING (collection_id)),
md AS (
  SELECT *, CASE WHEN obj IS NULL THEN MAP {}::MAP(VARCHAR, VARCHAR)
                 ELSE map_from_entries(list_transform(json_keys(obj),
                        lambda k: struct_pack(key := k, value := json_extract_string(obj, '$."' || k || '"')))) END AS metadata
  FROM m)
SELECT id AS chunk_id, name AS collection, json_extract_string(ccm, '$.embedder') AS embedder,
       CAST(json_extract(ccm, '$.dim') AS INTEGER) AS dim,
       metadata['source'] AS doc_id,
       CASE WHEN regexp_full_match(metadata['chunk'], '[0-9]+') THEN TRY_CAST(metadata['chunk'] AS INTEGER) END AS chunk_index,
       document AS text, metadata, embedding
FROM md
"""

RETRIEVAL_QUERY_CHECK_SQL = r"""
WITH c AS (SELECT name, json_extract_string(cmetadata, '$.embedder') AS e, CAST(json_extract(cmetadata, '$.dim') AS INTEGER) AS dim
           FROM vector_collections),
q AS (SELECT r.query_id, r.embedder, r.embedding, c.name, c.e, c.dim FROM rag_queries r LEFT JOIN c ON r.collection_name = c.name)
SELECT query_id, CASE WHEN name IS NULL THEN 'unknown_collection'
                      WHEN embedder IS DISTINCT FROM e THEN 'embedder_mismatch'
                      WHEN embedding IS NULL THEN 'no_vector'
                      WHEN len(embedding) IS DISTINCT FROM dim THEN 'wrong_length'
                      WHEN NOT list_bool_or(list_transform(embedding, lambda x: x <> 0)) THEN 'zero_vector' END AS reason
FROM q
WHERE name IS NULL OR embedder IS DISTINCT FROM e OR embedding IS NULL OR len(embedding) IS DISTINCT FROM dim
   OR NOT list_bool_or(list_transform(embedding, lambda x: x <> 0))
"""
