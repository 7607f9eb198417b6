"""Checking SQL (DuckDB dialect) for the observation-table queries.

Each constant computes, over the raw ``checklists`` table, what the query of
the same name in ``observation_models`` returns; the tests compare the two.
"""

from __future__ import annotations

from tarn.operators.observations import CATEGORICAL_POSITIONS, FIELDS, SKIP_POSITIONS


def _in(values) -> str:
    return "(" + ", ".join(str(v) for v in values) + ")"


ROLE_SQL = (
    f"CASE WHEN position IN {_in(SKIP_POSITIONS)} THEN 'skip' "
    "WHEN position IN (3, 4) THEN 'geo' WHEN position = 27 THEN 'label' "
    f"WHEN position IN {_in(CATEGORICAL_POSITIONS)} THEN 'categorical' ELSE 'numeric' END"
)
DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def decode_sql(text: str) -> str:
    return f"(CASE WHEN {text} = 'X' THEN 1.0 WHEN regexp_full_match({text}, '{DECIMAL}') THEN TRY_CAST({text} AS DOUBLE) END)"


def hash_sql(seed: int, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 8)) AS BIGINT)"


OBSERVATION_ROWS_SQL = f"""
SELECT min(line_id) AS line_id, id, arg_min(fields, line_id) AS fields
FROM (
  SELECT line_id, fields[1] AS id, fields
  FROM (SELECT line_id, string_split(line, ',') AS fields FROM checklists) s
  WHERE fields[1] <> 'SAMPLING_EVENT_ID' AND len(fields) = {FIELDS}
) g
GROUP BY id
"""

_CELLS = f"""
WITH records AS ({OBSERVATION_ROWS_SQL}),
cells AS (
  SELECT id, CAST(position AS INTEGER) AS position, text
  FROM (SELECT id, unnest(fields) AS text, generate_subscripts(fields, 1) AS position FROM records) u
),
roled AS (SELECT id, position, text, {ROLE_SQL} AS role FROM cells)
"""

COLUMN_ROLES_SQL = f"""
WITH hdr AS (
  SELECT arg_min(string_split(line, ','), line_id) AS f FROM checklists
  WHERE string_split(line, ',')[1] = 'SAMPLING_EVENT_ID'
), pos AS (SELECT CAST(range AS INTEGER) AS position FROM range(1, {FIELDS + 1}))
SELECT position, hdr.f[position] AS name, {ROLE_SQL} AS role,
       CASE WHEN {ROLE_SQL} = 'categorical' THEN 10 END AS arity
FROM pos LEFT JOIN hdr ON true
"""

COLUMN_DROP_SQL = """
SELECT line_id, array_to_string(list_filter(string_split(line, ','), lambda x, i: i NOT IN (954, 955, 1017, 1018)), ',') AS line
FROM checklists
"""

SENTINEL_DECODE_SQL = _CELLS + f"""
SELECT id, position, {decode_sql('text')} AS value FROM roled
WHERE role IN ('numeric', 'label') AND {decode_sql('text')} IS NOT NULL AND {decode_sql('text')} <> 0
"""

_LABEL = (
    f"CASE WHEN {decode_sql('fields[27]')} > 0 THEN CAST(1 AS DOUBLE) "
    f"WHEN {decode_sql('fields[27]')} IS NOT NULL THEN CAST(0 AS DOUBLE) END"
)

LABEL_ROWS_SQL = f"""
SELECT id, {_LABEL} AS label FROM ({OBSERVATION_ROWS_SQL}) r WHERE {_LABEL} IS NOT NULL
"""

GEO_POINTS_SQL = f"""
SELECT id, coalesce({_LABEL}, CAST(0 AS DOUBLE)) AS label, {decode_sql('fields[3]')} AS lat, {decode_sql('fields[4]')} AS lon
FROM ({OBSERVATION_ROWS_SQL}) r
WHERE {decode_sql('fields[3]')} IS NOT NULL AND {decode_sql('fields[4]')} IS NOT NULL
"""

SAMPLE_RECORDS_SQL = f"""
SELECT id, fields FROM ({OBSERVATION_ROWS_SQL}) r WHERE {hash_sql(0, 'id')} < 0.01 * 4294967296
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT id, CASE WHEN {hash_sql(1234, 'id')} < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM ({OBSERVATION_ROWS_SQL}) r
"""

KFOLD_SPLIT_SQL = f"""
SELECT id, CAST({hash_sql(435345, 'id')} % 5 AS INTEGER) AS fold FROM ({OBSERVATION_ROWS_SQL}) r
"""

MISSING_REPORT_SQL = _CELLS + """
SELECT position, count(*) AS missing FROM cells WHERE text = '?' GROUP BY position HAVING count(*) > 5000
"""

_MEANS = f"""
means AS (
  SELECT p.position, avg(v) AS mean
  FROM (SELECT CAST(range AS INTEGER) AS position FROM range(1, {FIELDS + 1})) p
  LEFT JOIN (
    SELECT position, CASE WHEN text = '?' THEN 0.0 WHEN text = '0' THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(text, '{DECIMAL}') THEN text END AS DOUBLE) END AS v
    FROM roled WHERE role = 'numeric'
  ) c ON c.position = p.position
  WHERE {ROLE_SQL.replace('position', 'p.position')} = 'numeric'
  GROUP BY p.position
)"""

_MODES = f"""
modes AS (
  SELECT p.position, m.mode
  FROM (SELECT CAST(range AS INTEGER) AS position FROM range(1, {FIELDS + 1})) p
  LEFT JOIN (
    SELECT position, arg_max(value, (n, -value)) AS mode FROM (
      SELECT position, {decode_sql('text')} AS value, count(*) AS n FROM roled
      WHERE role = 'categorical' AND {decode_sql('text')} IS NOT NULL AND {decode_sql('text')} <> 0
      GROUP BY position, {decode_sql('text')}
    ) c GROUP BY position
  ) m ON m.position = p.position
  WHERE {ROLE_SQL.replace('position', 'p.position')} = 'categorical'
)"""

COLUMN_MEANS_SQL = _CELLS + "," + _MEANS + "\nSELECT position, mean FROM means"

COLUMN_MODES_SQL = _CELLS + "," + _MODES + "\nSELECT position, mode FROM modes"

IMPUTE_VALUES_SQL = _CELLS + "," + _MEANS + "," + _MODES + f""",
fills AS (SELECT position, mean AS fill FROM means UNION ALL SELECT position, mode FROM modes),
filled AS (
  SELECT r.id, r.position, CASE WHEN r.text = '?' THEN f.fill ELSE {decode_sql('r.text')} END AS value
  FROM roled r LEFT JOIN fills f ON f.position = r.position
  WHERE r.role IN ('numeric', 'categorical')
)
SELECT id, position, value FROM filled WHERE value IS NOT NULL AND value <> 0
"""

ONE_HOT_SQL = _CELLS + f"""
SELECT id, position, CASE WHEN text = '?' THEN 0 ELSE CAST(TRY_CAST(text AS DOUBLE) AS INTEGER) END AS slot
FROM roled
WHERE role = 'categorical' AND (text = '?' OR (
  regexp_full_match(text, '{DECIMAL}') AND TRY_CAST(text AS DOUBLE) = floor(TRY_CAST(text AS DOUBLE))
  AND TRY_CAST(text AS DOUBLE) BETWEEN 0 AND 9))
"""

_ENCODED = _CELLS + f""",
labelled AS (SELECT id, {_LABEL} AS label, fields FROM records WHERE {_LABEL} IS NOT NULL),
located AS (
  SELECT id, {decode_sql('fields[3]')} AS lat, {decode_sql('fields[4]')} AS lon FROM labelled
),
slots AS (
  SELECT r.id, l.label, r.position - 1 AS slot,
    CASE
      WHEN r.position = 3 THEN CASE WHEN g.lat IS NOT NULL AND g.lon IS NOT NULL THEN g.lat ELSE 0.0 END
      WHEN r.position = 4 THEN CASE WHEN g.lat IS NOT NULL AND g.lon IS NOT NULL THEN g.lon ELSE 0.0 END
      WHEN r.role IN ('numeric', 'categorical') THEN coalesce({decode_sql('r.text')}, 0.0)
      ELSE 0.0 END AS value
  FROM roled r JOIN labelled l ON l.id = r.id JOIN located g ON g.id = r.id
),
nonzero AS (SELECT id, label, CAST(slot AS INTEGER) AS slot, value FROM slots WHERE value <> 0),
examples AS (
  SELECT * FROM nonzero
  UNION ALL
  SELECT id, label, -1 AS slot, 0.0 AS value FROM labelled WHERE id NOT IN (SELECT id FROM nonzero)
)
"""

ASSEMBLE_FEATURES_SQL = _ENCODED + "SELECT id, label, slot, value FROM examples"

PREPARE_EXAMPLES_SQL = _ENCODED + f"""
SELECT e.id, CASE WHEN {hash_sql(1234, 'e.id')} < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS split,
       e.label, e.slot, e.value
FROM examples e
"""

INDEX_CATEGORIES_SQL = _ENCODED + """,
distinct_values AS (SELECT DISTINCT slot, value FROM slots),
small AS (SELECT slot FROM distinct_values GROUP BY slot HAVING count(*) <= 4)
SELECT CAST(d.slot AS INTEGER) AS slot, d.value,
       CAST(row_number() OVER (PARTITION BY d.slot ORDER BY d.value <> 0, d.value) - 1 AS INTEGER) AS index
FROM distinct_values d JOIN small s ON s.slot = d.slot
"""

EXAMPLES_LIBSVM_SQL = _ENCODED + """
SELECT label, coalesce(string_agg(CAST(slot + 1 AS VARCHAR) || ':' || CAST(value AS VARCHAR), ' ' ORDER BY slot)
                       FILTER (WHERE slot >= 0), '') AS features
FROM examples GROUP BY id, label
"""

_CENTRES = """
centres AS (
  SELECT CAST(range AS INTEGER) AS c, 25 + 2.5 * floor(range / 10) AS clat, -125 + 6 * (range % 10) AS clon
  FROM range(0, 100)
)"""

GEO_ASSIGN_SQL = f"""
WITH points AS ({GEO_POINTS_SQL}), {_CENTRES},
scored AS (
  SELECT p.id, c.c AS cluster, (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon) AS dist2,
         row_number() OVER (PARTITION BY p.id ORDER BY (p.lat - c.clat) * (p.lat - c.clat) + (p.lon - c.clon) * (p.lon - c.clon), c.c) AS rn
  FROM points p, centres c
)
SELECT id, cluster, dist2 FROM scored WHERE rn = 1
"""

CLUSTER_COST_SQL = f"""
SELECT count(*) AS points, coalesce(sum(dist2), 0.0) AS cost FROM ({GEO_ASSIGN_SQL}) a
"""

_SCORED = f"""
WITH records AS ({OBSERVATION_ROWS_SQL}),
scored AS (
  SELECT id, {_LABEL} AS label, coalesce({decode_sql('fields[1020]')}, 0.0) / 9.0 AS score
  FROM records WHERE {_LABEL} IS NOT NULL
),
predicted AS (SELECT *, CASE WHEN score >= 5.0 / 9.0 THEN 1.0 ELSE 0.0 END AS prediction FROM scored)
"""

EVAL_ACCURACY_SQL = _SCORED + """
SELECT count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM predicted
"""

EVAL_MSE_SQL = _SCORED + """
SELECT count(*) AS rows, avg((score - label) * (score - label)) AS mse FROM predicted
"""

EVAL_ROC_SQL = _SCORED + """,
counts AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM scored GROUP BY score),
ranked AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS UNBOUNDED PRECEDING) - neg AS below FROM counts)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM ranked
"""

EVAL_PR_SQL = _SCORED + """,
counts AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM scored GROUP BY score),
run AS (
  SELECT score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS idx
  FROM counts WINDOW w AS (ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
total AS (SELECT sum(pos) AS p FROM counts),
pts AS (
  SELECT score AS threshold, idx, CASE WHEN total.p > 0 THEN tp / total.p END AS recall, tp / (tp + fp) AS precision
  FROM run, total
),
steps AS (
  SELECT recall, precision,
         coalesce(lag(recall) OVER (ORDER BY idx), 0.0) AS r0,
         coalesce(lag(precision) OVER (ORDER BY idx), precision) AS p0
  FROM pts
),
area AS (SELECT sum((recall - r0) * (precision + p0) / 2.0) AS a FROM steps)
SELECT threshold, recall, precision, CASE WHEN recall IS NOT NULL THEN (SELECT a FROM area) END AS area FROM pts
"""

CV_SUMMARY_SQL = _SCORED + f""",
folds AS (
  SELECT CAST({hash_sql(435345, 'id')} % 5 AS INTEGER) AS fold,
         avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS score
  FROM predicted GROUP BY 1
)
SELECT fold, score, (score - avg(score) OVER ()) * (score - avg(score) OVER ()) AS sq_dev,
       avg(score) OVER () AS mean, stddev_samp(score) OVER () AS stddev, count(*) OVER () AS folds
FROM folds
"""

SPECIES_PAIRS_SQL = f"""
WITH kept AS ({OBSERVATION_ROWS_SQL}), cells AS (
  SELECT id, unnest(range(20, 954)) AS position,
         unnest(fields[20:953]) AS text
  FROM kept
), seen AS (
  SELECT id, CAST(position AS INTEGER) AS position FROM cells
  WHERE {decode_sql('text')} > 0
), own AS (
  SELECT position, any_value(r.name) AS name, count(*) AS n FROM seen JOIN ({COLUMN_ROLES_SQL}) r USING (position) GROUP BY position
), pairs AS (
  SELECT a.position AS position_a, b.position AS position_b, count(*) AS together
  FROM seen a JOIN seen b ON a.id = b.id AND a.position < b.position GROUP BY ALL
)
SELECT position_a, position_b, a.name AS name_a, b.name AS name_b, a.n AS seen_a, b.n AS seen_b, together,
       together * (SELECT count(*) FROM kept) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN own a ON a.position = position_a JOIN own b ON b.position = position_b
"""
