"""Brute-force DuckDB reference queries for the corpus jobs that have an exact expected result."""


def _reachability_cte(nodes: str, edges: str) -> str:
    """Build the recursive CTE ``reached``, pairing each node with all reachable nodes. ``edges`` must be symmetric."""
    return f"""reached(node, other) AS (
        SELECT node, node FROM ({nodes}) AS nodes(node)
        UNION SELECT reached.node, {edges}.other FROM reached JOIN {edges} ON {edges}.one = reached.other
    )"""


SIMILAR_DOCUMENTS = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
        ) AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, shingle FROM (
            SELECT doc_id, unnest(list_transform(
                range(1, greatest(len(words) - 2, 1) + 1),
                lambda n: concat_ws(' ', words[n], words[n + 1], words[n + 2])
            )) AS shingle FROM worded WHERE len(words) > 0
        )
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
        FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT one, other FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * n_shared >= 90 * (a.n_shingles + b.n_shingles - n_shared)
    ), {_reachability_cte("SELECT doc_id FROM documents", "links")}
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached ON node = doc_id GROUP BY ALL
"""

SIMILAR_EMBEDDINGS = f"""
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS embedding FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ), links AS (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable AS a JOIN usable AS b USING (label)
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.embedding, b.embedding) >= 0.93
    ), {_reachability_cte("SELECT vec_id FROM embeddings", "links")}
    SELECT node AS vec_id, (SELECT count(*) FROM links WHERE one = node) AS n_links, min(other) AS component_id,
        node = min(other) AS kept
    FROM reached GROUP BY node
"""
