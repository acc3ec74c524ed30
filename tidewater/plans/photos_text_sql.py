"""Reference SQL (DuckDB dialect) for the photo-search and text jobs, used by the tests as an oracle."""

WS = r"[\pZ\t-\r\x{85}]"
NOT_WS = r"[^\pZ\t-\r\x{85}]"

PHOTO_FILE_SCAN_SQL = r"""
SELECT DISTINCT photo_id, path, regexp_extract(path, '[^/]*$') AS file_name FROM photo_faces
WHERE regexp_matches(lower(regexp_extract(path, '[^/]*$')), '\.(jpg|jpeg|png)')
"""

BASELINE_VECTORS_SQL = """
SELECT photo_id, arg_min(path, face_no), arg_min(vector, face_no) FROM reference_faces
WHERE vector IS NOT NULL GROUP BY photo_id
"""

FACE_VOTE_MATCH_SQL = f"""
WITH scan AS ({PHOTO_FILE_SCAN_SQL}),
base AS ({BASELINE_VECTORS_SQL.replace('arg_min(vector, face_no)', 'arg_min(vector, face_no) AS vector')}),
nb AS (SELECT count(*) AS b FROM base),
faces AS (SELECT DISTINCT f.photo_id, f.face_no, f.vector FROM photo_faces f JOIN scan USING (photo_id)
          WHERE f.vector IS NOT NULL),
d AS (SELECT faces.photo_id, faces.face_no,
             count_if(list_sum(list_transform(list_zip(faces.vector, base.vector),
                      lambda z: (CAST(z[1] AS DOUBLE) - CAST(z[2] AS DOUBLE)) ** 2)) <= 0.36) AS hits
      FROM faces, base GROUP BY ALL),
s AS (SELECT photo_id, max(hits / (SELECT b FROM nb)) AS best_share, count(*) AS n_faces FROM d GROUP BY photo_id)
SELECT scan.photo_id, scan.path, CAST(coalesce(s.n_faces, 0) AS INTEGER), s.best_share,
       coalesce(s.best_share > 0.5, false)
FROM scan LEFT JOIN s USING (photo_id)
"""

PHOTO_MATCH_MANIFEST_SQL = f"""
SELECT row_number() OVER (ORDER BY photo_id) - 1 AS seq, photo_id, path,
       'saved_file_' || CAST(row_number() OVER (ORDER BY photo_id) - 1 AS VARCHAR) || '.png'
FROM ({FACE_VOTE_MATCH_SQL}) m(photo_id, path, n_faces, best_share, matched) WHERE matched
"""

CLEAN = (f"regexp_replace(regexp_replace(trim(regexp_replace(replace(regexp_replace(text, '@{NOT_WS}*{WS}', ' ', 'g'),"
         f" '&amp;', '&'), '{WS}+', ' ', 'g')), 'https?://.*$', ''), 'www\\..*$', '')")

POST_CLEANING_SQL = f"SELECT post_id, {CLEAN} AS clean FROM posts"

TEXT_LENGTH_PROFILE_SQL = f"""
WITH l AS (SELECT length(clean) AS len FROM ({POST_CLEANING_SQL}) WHERE clean IS NOT NULL)
SELECT CAST(len AS INTEGER), count(*), (SELECT quantile_cont(len, 0.99) FROM l) FROM l GROUP BY len
"""

HEAD_PER_CLASS_SQL = f"""
WITH r AS (SELECT post_id, CASE WHEN sentiment > 0 THEN 1 ELSE 0 END AS label, {CLEAN} AS clean FROM posts),
k AS (SELECT * FROM r WHERE clean IS NOT NULL)
SELECT 'head', post_id, label, CAST(pos AS INTEGER) FROM (
  SELECT post_id, label, row_number() OVER (PARTITION BY label ORDER BY post_id) AS pos FROM k) WHERE pos <= 500
UNION ALL
SELECT 'long', post_id, label, CAST(pos AS INTEGER) FROM (
  SELECT post_id, label, row_number() OVER (PARTITION BY label ORDER BY post_id) AS pos FROM k
  WHERE length(clean) > 50) WHERE pos <= 3
"""

SALIENCY_NORMALIZE_SQL = """
WITH n AS (SELECT doc_id, tokens,
                  list_transform(grads, lambda g: sqrt(list_sum(list_transform(g, lambda x: CAST(x AS DOUBLE) * x)))) AS norms
           FROM token_scores),
e AS (SELECT doc_id, list_max(norms) AS mx, unnest(tokens) AS token, unnest(norms) AS norm,
             generate_subscripts(tokens, 1) - 1 AS pos FROM n)
SELECT doc_id, CAST(pos AS INTEGER), token, norm, CASE WHEN mx > 0 THEN norm / mx ELSE 0.0 END FROM e
"""

TEXT_ENCODING_SQL = f"""
WITH c AS (SELECT post_id, list_filter(string_split_regex(lower(clean), '{WS}+'), lambda t: t <> '') AS toks
           FROM ({POST_CLEANING_SQL}) WHERE clean IS NOT NULL),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY token) + 3 AS INTEGER) AS id
      FROM (SELECT DISTINCT unnest(toks) AS token FROM c)),
e AS (SELECT post_id, unnest(toks[1:148]) AS token, generate_subscripts(toks[1:148], 1) AS pos FROM c),
j AS (SELECT e.post_id, list(v.id ORDER BY e.pos) AS body FROM e JOIN v USING (token) GROUP BY e.post_id),
m AS (SELECT c.post_id, len(c.toks) AS n_tokens, [2] || coalesce(j.body, CAST([] AS INTEGER[])) || [3] AS ids
      FROM c LEFT JOIN j USING (post_id))
SELECT post_id, ids || list_transform(range(150 - len(ids)), lambda i: 0) AS ids,
       list_transform(ids || list_transform(range(150 - len(ids)), lambda i: 0), lambda i: CASE WHEN i <> 0 THEN 1 ELSE 0 END),
       CAST(n_tokens AS INTEGER)
FROM m
"""

PHOTO_LEDGER_SQL = f"""
WITH v(photo_id, path, n_faces, best_share, matched) AS ({FACE_VOTE_MATCH_SQL}),
s AS (SELECT photo_id, max(CASE status WHEN 'unreadable' THEN 2 WHEN 'no_face' THEN 1 ELSE 0 END) AS s
      FROM photo_faces GROUP BY photo_id)
SELECT v.path, v.photo_id,
       CASE WHEN s.s = 2 THEN 'unreadable' WHEN s.s = 1 AND v.n_faces = 0 THEN 'no_face'
            WHEN v.matched THEN 'matched' ELSE 'not_matched' END,
       v.best_share
FROM v LEFT JOIN s USING (photo_id)
"""
