"""DuckDB SQL equivalents of the census queries, run on views named after the source tables."""

from tallygrove.spec import CENSUS

_POSITION = {name: position for position, name in enumerate(CENSUS.names, 1)}


def _parse_number_sql(cell: str) -> str:
    return rf"""CASE WHEN regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(TRY_CAST(trim({cell}, ' ') AS DOUBLE))
                     THEN TRY_CAST(trim({cell}, ' ') AS DOUBLE) END"""


def typed_lines_sql(relation: str) -> str:
    """Build a subquery that adds the field count (`width`) and 15 typed fields to `relation`."""
    fields = ", ".join(
        (
            f"{_parse_number_sql(f'cells[{i}]')} AS {name}"
            if name in CENSUS.numeric
            else f"nullif(cells[{i}], '?') AS {name}"
        )
        for name, i in _POSITION.items()
    )
    return f"""(
        SELECT * EXCLUDE (cells), len(cells) AS width, {fields}
        FROM (SELECT *, string_split(value, ', ') AS cells FROM {relation}))"""


def unpivot_categories_sql(relation: str) -> str:
    """Build a subquery unpivoting categorical fields to `(field, value)`, keeping input columns."""
    return f"""(
        SELECT *, unnest({CENSUS.categorical}) AS field,
               unnest([{", ".join(CENSUS.categorical)}]) AS value
        FROM {relation})"""


def _code(count: str, per: str = "field", value: str = "value") -> str:
    window = f"PARTITION BY {per} ORDER BY {count} DESC, {value}"
    return f"CAST(row_number() OVER ({window}) - 1 AS DOUBLE)"


_HAS_ALL_NUMBERS = " AND ".join(f"{name} IS NOT NULL" for name in CENSUS.numeric)
_HAS_LABEL = "coalesce(income IN ('low', 'low.', 'high', 'high.'), false)"

_LINES = """(
    SELECT * FROM (
        SELECT 'train' AS source, * FROM census_train UNION ALL SELECT 'test', * FROM census_test)
    WHERE trim(value, ' ') <> '')"""
_RECORDS = f"""(
    SELECT * EXCLUDE (value), CAST(income LIKE 'high%' AS DOUBLE) AS label
    FROM {typed_lines_sql(_LINES)} WHERE {_HAS_ALL_NUMBERS} AND {_HAS_LABEL})"""
TRAINING_RECORDS = f"(SELECT * FROM {_RECORDS} WHERE source = 'train')"
HELD_OUT_RECORDS = f"(SELECT * FROM {_RECORDS} WHERE source = 'test')"

VALID_MESSAGES = f"""(
    SELECT DISTINCT * EXCLUDE (value) FROM {typed_lines_sql("census_intake")}
    WHERE width >= 14 AND {_HAS_ALL_NUMBERS})"""
LATEST_MESSAGES = f"""(
    SELECT * FROM {VALID_MESSAGES} WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1)"""


def _record_widths_sql(per: str) -> str:
    return f"""
        WITH widths AS (
            SELECT *, CAST(len(string_split(value, ', ')) AS INTEGER) AS width FROM {_LINES}),
        commonest AS (
            SELECT {per}, width AS n_fields FROM widths GROUP BY {per}, width
            QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY count(*) DESC, width) = 1)
        SELECT {per}, count(*) AS n_lines, n_fields, arg_min(width, line_id) AS first_line_fields,
               count(*) FILTER (width <> n_fields) AS n_other_width
        FROM widths JOIN commonest USING ({per}) GROUP BY ALL"""


RECORD_WIDTH_BY_TABLE = _record_widths_sql("source")

RECORD_WIDTH_BY_FILE = _record_widths_sql("source, file_name")

CENSUS_TYPED_FIELDS = f"""
    SELECT source, line_id, {", ".join(CENSUS.names)} FROM {typed_lines_sql(_LINES)}"""

CENSUS_REJECTS = f"""
    SELECT source, line_id,
           CASE WHEN width < 15 THEN 'too_few_fields'
                WHEN NOT ({_HAS_ALL_NUMBERS}) THEN 'bad_number' ELSE 'bad_label' END AS reason,
           CASE WHEN width < 15 THEN NULL
                {" ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in CENSUS.numeric)}
                ELSE 'income' END AS field,
           value
    FROM {typed_lines_sql(_LINES)} WHERE NOT ({_HAS_ALL_NUMBERS} AND {_HAS_LABEL})"""

CENSUS_FIELD_PROFILE = f"""
    SELECT source, field, count(*) FILTER (cell IS NULL) AS n_absent,
           count(*) FILTER (cell = '?') AS n_marked,
           count(DISTINCT nullif(cell, '?')) AS n_distinct,
           CASE WHEN is_numeric THEN count(*) FILTER (cell <> '?' AND number IS NULL) END AS n_bad,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM (
        SELECT *, field IN {tuple(CENSUS.numeric)} AS is_numeric,
               CASE WHEN is_numeric THEN {_parse_number_sql("cell")} END AS number
        FROM (
            SELECT source, unnest({CENSUS.names}) AS field,
                   unnest(string_split(value, ', ')[:15]) AS cell
            FROM {_LINES}))
    GROUP BY source, field, is_numeric"""

CATEGORY_CODES = f"""
    WITH cells AS {unpivot_categories_sql(TRAINING_RECORDS)}
    SELECT field, value, count(*) AS count, {_code("count(*)")} AS code
    FROM cells WHERE value IS NOT NULL GROUP BY field, value
    UNION ALL
    SELECT field, NULL, count(line_id) - count(value), count(DISTINCT value)
    FROM (SELECT unnest({CENSUS.categorical}) AS field) LEFT JOIN cells USING (field)
    GROUP BY field"""

ENCODED_RECORDS = f"""
    WITH codes AS ({CATEGORY_CODES})
    SELECT source, line_id, {", ".join(CENSUS.numeric)},
           {", ".join(
               f"max(coalesce(known.code, extra.code)) FILTER (c.field = '{name}') AS {name}"
               for name in CENSUS.categorical
           )},
           label
    FROM {unpivot_categories_sql(_RECORDS)} AS c
    LEFT JOIN codes AS known ON known.field = c.field AND known.value = c.value
    JOIN codes AS extra ON extra.field = c.field AND extra.value IS NULL
    GROUP BY ALL"""

LABEL_CODES = rf"""
    SELECT *, CASE WHEN income IS NOT NULL AND train_count > 0
                   THEN {_code("train_count", per="income IS NULL", value="income")} END AS code
    FROM (
        SELECT nullif(regexp_replace(cell, '\.$', ''), '?') AS income,
               count(*) FILTER (source = 'train') AS train_count,
               count(*) FILTER (source = 'test') AS test_count
        FROM (SELECT source, string_split(value, ', ')[15] AS cell FROM {_LINES})
        WHERE cell IS NOT NULL GROUP BY ALL)"""

FEATURE_VECTORS = f"""
    SELECT line_id, CAST(unnest(range(14)) AS INTEGER) AS slot,
           unnest({CENSUS.features}) AS feature, unnest([{", ".join(CENSUS.features)}]) AS value
    FROM ({ENCODED_RECORDS}) WHERE source = 'test'"""

FOLD_CATEGORY_CODES = f"""
    SELECT *, CASE WHEN fit_count > 0 THEN {_code("fit_count", per="fold, field")}
                   ELSE count(*) FILTER (fit_count > 0) OVER (PARTITION BY fold, field) END AS code
    FROM (
        SELECT fold, field, value,
               count(*) FILTER ((line_id - fold) % 3 <> 0) AS fit_count,
               count(*) FILTER ((line_id - fold) % 3 = 0) AS held_out_count
        FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM {unpivot_categories_sql(TRAINING_RECORDS)})
        WHERE value IS NOT NULL GROUP BY ALL)"""

CATEGORY_CODE_DRIFT = f"""
    SELECT *, CASE WHEN train_count = 0 THEN 'unseen' WHEN test_count = 0 THEN 'vanished'
                   WHEN train_code = test_code THEN 'same' ELSE 'moved' END AS status
    FROM (
        SELECT *, CASE WHEN train_count > 0 THEN {_code("train_count")} END AS train_code,
               CASE WHEN test_count > 0 THEN {_code("test_count")} END AS test_code
        FROM (
            SELECT field, value, count(*) FILTER (source = 'train') AS train_count,
                   count(*) FILTER (source = 'test') AS test_count
            FROM {unpivot_categories_sql(_RECORDS)} WHERE value IS NOT NULL GROUP BY ALL))"""

INCOME_RATE_BY_CATEGORY = f"""
    SELECT field, value, count(*) AS n_records, count(*) FILTER (label = 1) AS n_high,
           avg(label) AS high_rate,
           sum(fnlwgt * label) FILTER (fnlwgt > 0) / sum(fnlwgt) FILTER (fnlwgt > 0)
               AS weighted_high_rate
    FROM {unpivot_categories_sql(TRAINING_RECORDS)} GROUP BY ALL"""

# Compute ROC AUC with the rank-sum (Mann-Whitney U) formula.
NUMERIC_FEATURE_AUC = f"""
    SELECT feature, count(DISTINCT score) AS n_values,
           (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM (SELECT unnest({CENSUS.numeric}) AS feature)
    LEFT JOIN (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM (
            SELECT label, unnest({CENSUS.numeric}) AS feature,
                   unnest([{", ".join(CENSUS.numeric)}]) AS score
            FROM {TRAINING_RECORDS})
        WINDOW by_score AS (PARTITION BY feature ORDER BY score)) USING (feature)
    GROUP BY feature"""

CATEGORY_ASSOCIATION = f"""
    WITH cells AS (
        SELECT line_id, field, coalesce(value, '?') AS value FROM {unpivot_categories_sql(TRAINING_RECORDS)}),
    observed AS (
        SELECT x.field AS field_a, y.field AS field_b, x.value AS a, y.value AS b, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY x.field, y.field, x.value) AS n_a,
               sum(count(*)) OVER (PARTITION BY x.field, y.field, y.value) AS n_b
        FROM cells AS x JOIN cells AS y USING (line_id)
        WHERE list_position({CENSUS.categorical}, x.field)
              < list_position({CENSUS.categorical}, y.field)
        GROUP BY x.field, y.field, x.value, y.value)
    SELECT field_a, field_b, CAST(sum(n) AS BIGINT) AS n_records,
           sqrt(greatest(sum(n * n / (n_a * n_b)) - 1, 0)
                / nullif(least(count(DISTINCT a), count(DISTINCT b)) - 1, 0)) AS cramers_v
    FROM observed GROUP BY ALL"""

WEEKLY_FEATURE_DRIFT = f"""
    WITH messages AS (
        SELECT CAST(date_trunc('week', received_at) AS DATE) AS week, {", ".join(CENSUS.features)}
        FROM {VALID_MESSAGES}),
    sides AS (
        SELECT 1 AS is_new, * FROM messages UNION ALL
        SELECT 0, week, {", ".join(CENSUS.features)}
        FROM (SELECT DISTINCT week FROM messages), {TRAINING_RECORDS}),
    cells AS (
        SELECT is_new, week, unnest({CENSUS.numeric}) AS feature,
               unnest([{", ".join(CENSUS.numeric)}]) AS number, NULL AS category
        FROM sides UNION ALL
        SELECT is_new, week, field, NULL, value FROM {unpivot_categories_sql("sides")}),
    counts AS (
        SELECT week, feature, number, sum(is_new) AS a, sum(1 - is_new) AS b,
               sum(a) OVER (PARTITION BY week, feature) AS n_a,
               sum(b) OVER (PARTITION BY week, feature) AS n_b
        FROM cells GROUP BY week, feature, number, category),
    gaps AS (
        SELECT *, a / n_a - b / nullif(n_b, 0) AS gap,
               sum(gap) OVER (PARTITION BY week, feature ORDER BY number) AS gap_so_far
        FROM counts)
    SELECT week, feature, CAST(n_a AS BIGINT) AS n_messages, CAST(n_b AS BIGINT) AS n_train,
           CASE WHEN feature IN {CENSUS.numeric} THEN max(abs(gap_so_far))
                ELSE sum(abs(gap)) / 2 END AS distance
    FROM gaps GROUP BY week, feature, n_a, n_b"""

ORDERS_PREPARE_BY_SPEC = f"""
    WITH kept AS (
        SELECT o_orderkey, o_totalprice, o_orderpriority AS priority,
               CAST(o_custkey AS VARCHAR) AS customer, o_orderstatus AS status
        FROM orders WHERE o_orderstatus IS NOT NULL AND isfinite(o_totalprice)),
    codes AS (
        SELECT field, value, {_code("count(*)")} AS code
        FROM (UNPIVOT kept ON priority, customer, status INTO NAME field VALUE value)
        GROUP BY field, value)
    SELECT o_orderkey, o_totalprice,
           coalesce(p.code, (SELECT count(DISTINCT priority) FROM kept)) AS priority_code,
           coalesce(c.code, (SELECT count(DISTINCT customer) FROM kept)) AS customer_code,
           s.code AS label
    FROM kept
    LEFT JOIN codes AS p ON p.field = 'priority' AND p.value = priority
    LEFT JOIN codes AS c ON c.field = 'customer' AND c.value = customer
    LEFT JOIN codes AS s ON s.field = 'status' AND s.value = status"""
