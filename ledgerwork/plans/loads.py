"""Loads of raw exports into named, typed tables, with a report of what each load did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwork.operators.positions import position_cells
from ledgerwork.plans.positions import DATED_CELL_SCHEMA, current_position_cells
from ledgerwork.sources import versioned
from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import table_root

# Fields of the parking-violation export, in the order of its lines.
VIOLATION_FIELDS = [
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date", "violation_code", "vehicle_body_type",
    "vehicle_make", "issuing_agency", "street_code", "street_name", "violation_text", "vehicle_color",
]
_TYPES = {"summons_number": "bigint", "violation_code": "int", "issue_date": "date"}
# A field with its comma. Possessive loops do not recurse, however long a quoted text is.
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+),'


def position_table_loads(spark: SparkSession, data_dir: str, table: str = "position") -> DataFrame:
    """Load the position files by date into the table ``table`` and report each load.

    A load's cell is the last one of its file. Comparing every cell with that
    of the load before it takes one pass over all loads, in groups of at most
    one row a date. The final table is written as a new version, which the name
    then shows; a repeated run leaves it with the same content.
    """
    rows = read_table(spark, data_dir, "positions").distinct()
    cells = position_cells(rows, ["file_date", "line_no"])
    root = table_root(spark, f"loads_{table}", data_dir)
    versioned.show_as(spark, table, DATED_CELL_SCHEMA, versioned.write_version(current_position_cells(cells), root))

    key = ["row_key", "qualifier"]
    loaded = cells.groupBy(*key, "file_date").agg(F.max(F.struct("line_no", "value")).alias("cell"))
    before = F.lag("cell.value").over(Window.partitionBy(*key).orderBy("file_date"))
    compared = loaded.select("file_date", F.col("cell.value").alias("value"), before.alias("before"))
    changes = compared.groupBy("file_date").agg(
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before") != F.col("value")).alias("changed"),
        F.count_if(F.col("before") == F.col("value")).alias("unchanged"),
    )
    files = rows.groupBy("file_date").agg(F.count(F.lit(1)).alias("rows"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "changed", "unchanged")]
    report = files.join(changes, "file_date", "left").select("file_date", "rows", *counts)
    # One row for each file date.
    so_far = F.sum("added").over(Window.orderBy("file_date"))
    return report.withColumn("table_cells", so_far)


POSITION_TABLE_LOADS_SQL = """
WITH p AS (SELECT DISTINCT acct_key, pp_code, posn, amount, file_date, line_no FROM positions),
c AS (SELECT acct_key, file_date, qualifier, arg_max(value, line_no) AS value
      FROM (SELECT acct_key, file_date, line_no, 'pp_code' AS qualifier, pp_code AS value FROM p
            UNION ALL SELECT acct_key, file_date, line_no, 'position', posn FROM p
            UNION ALL SELECT acct_key, file_date, line_no, 'amount', amount FROM p)
      WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2, 3),
d AS (SELECT *, lag(value) OVER (PARTITION BY acct_key, qualifier ORDER BY file_date) AS before FROM c),
l AS (SELECT file_date, count(*) FILTER (WHERE before IS NULL) AS added, count(*) FILTER (WHERE before <> value) AS changed,
             count(*) FILTER (WHERE before = value) AS unchanged FROM d GROUP BY 1),
r AS (SELECT file_date, count(DISTINCT line_no) AS rows FROM p GROUP BY 1)
SELECT file_date, rows, coalesce(added, 0) AS added, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged,
       CAST(sum(coalesce(added, 0)) OVER (ORDER BY file_date) AS BIGINT) AS table_cells
FROM r LEFT JOIN l USING (file_date)
"""


def parse_violations(lines: DataFrame) -> DataFrame:
    """Every line but empty ones and headers as typed fields, or as ``value`` with the ``reason`` it is rejected for.

    Fields are separated by commas; one in double quotes may hold commas, and
    ``""`` for a quote. A reason is ``quotes``, ``fields`` (their number), or the
    first field that does not fit its type.
    """
    data = lines.where((F.col("value") != "") & ~F.col("value").startswith("summons_number,"))
    ended = F.concat("value", F.lit(","))
    raw = F.regexp_extract_all(ended, F.lit(_FIELD), F.lit(1))
    plain = F.transform(
        raw, lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )
    split = data.select("value", ended.rlike(rf"\A(?:{_FIELD})++\z").alias("whole"), plain.alias("f"))

    def at(name: str) -> Column:
        return F.get("f", F.lit(VIOLATION_FIELDS.index(name)))

    day = F.when(at("issue_date").rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_timestamp(at("issue_date"), F.lit("MM/dd/yyyy")))
    count = len(VIOLATION_FIELDS)
    right_size = (F.size("f") == count) | ((F.size("f") == count + 4) & (F.array_join(F.slice("f", count + 1, 4), "") == ""))
    reason = (
        F.when(~F.col("whole"), "quotes")
        .when(~right_size, "fields")
        .when(~at("summons_number").rlike(r"\A[0-9]{1,18}\z"), "summons_number")
        .when(day.isNull(), "issue_date")
        .when(~at("violation_code").rlike(r"\A[0-9]{1,9}\z"), "violation_code")
    )
    judged = split.withColumn("day", day.cast("date")).withColumn("reason", reason)
    accepted = F.col("reason").isNull()

    def typed(name: str) -> Column:
        value = F.col("day") if name == "issue_date" else F.nullif(at(name), F.lit("")).cast(_TYPES.get(name, "string"))
        return F.when(accepted, value).alias(name)

    return judged.select(*map(typed, VIOLATION_FIELDS), F.when(~accepted, F.col("value")).alias("value"), "reason")


def violation_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the violation export into a typed table; lines that do not fit go to quarantine.

    One pass writes both, as the folders ``accepted=true`` and
    ``accepted=false`` of a new version; the latter has each line and its reason.
    """
    parsed = parse_violations(read_table(spark, data_dir, "violation_lines"))
    marked = parsed.withColumn("accepted", F.col("reason").isNull())
    path = versioned.write_version(marked, table_root(spark, "violations", data_dir), ["accepted"])
    columns = ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in VIOLATION_FIELDS)
    return spark.read.schema(f"{columns}, accepted boolean").parquet(path).where("accepted").select(*VIOLATION_FIELDS)


_RAW = """regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^",]*),', 1)"""
_PLAIN = """[CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END FOR x IN r]"""
VIOLATION_TABLE_LOAD_SQL = f"""
WITH l AS (SELECT value, {_RAW} AS r FROM violation_lines WHERE value <> '' AND NOT starts_with(value, 'summons_number,')),
p AS (SELECT {_PLAIN} AS f FROM l WHERE array_to_string(r, ',') = value),
t AS (SELECT f, CAST(try_strptime(f[5], '%m/%d/%Y') AS DATE) AS day FROM p
      WHERE (len(f) = 13 OR (len(f) = 17 AND array_to_string(f[14:], '') = ''))
        AND regexp_full_match(f[1], '[0-9]{{1,18}}') AND regexp_full_match(f[6], '[0-9]{{1,9}}')
        AND regexp_full_match(f[5], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}'))
SELECT CAST(f[1] AS BIGINT) AS summons_number, nullif(f[2], '') AS plate_id, nullif(f[3], '') AS registration_state,
       nullif(f[4], '') AS plate_type, day AS issue_date, CAST(f[6] AS INTEGER) AS violation_code,
       nullif(f[7], '') AS vehicle_body_type, nullif(f[8], '') AS vehicle_make, nullif(f[9], '') AS issuing_agency,
       nullif(f[10], '') AS street_code, nullif(f[11], '') AS street_name, nullif(f[12], '') AS violation_text,
       nullif(f[13], '') AS vehicle_color
FROM t WHERE day IS NOT NULL
"""


def violation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and different plates by month, registration state and violation code, with every subtotal.

    Rows are first counted by plate, so that the eight levels are made from the
    counts and a common value is reduced before it is shuffled.
    """
    by = ["month", "registration_state", "violation_code"]
    parsed = parse_violations(read_table(spark, data_dir, "violation_lines")).where(F.col("reason").isNull())
    rows = parsed.withColumn("month", F.trunc("issue_date", "month")).groupBy(*by, "plate_id").agg(F.count(F.lit(1)).alias("n"))
    levels = rows.cube(*by).agg(
        F.grouping_id().alias("level"), F.sum("n").alias("violations"), F.count_distinct("plate_id").alias("plates")
    )
    chosen = [F.when(F.col("level").bitwiseAND(4 >> i) == 0, F.lit(name)) for i, name in enumerate(by)]
    return levels.select(F.concat_ws(",", *chosen).alias("grouped_by"), *by, "violations", "plates")


VIOLATION_CUBE_SQL = f"""
WITH v AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS month, registration_state, violation_code, plate_id
           FROM ({VIOLATION_TABLE_LOAD_SQL}))
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                      CASE WHEN grouping(registration_state) = 0 THEN 'registration_state' END,
                      CASE WHEN grouping(violation_code) = 0 THEN 'violation_code' END) AS grouped_by,
       month, registration_state, violation_code, count(*) AS violations, count(DISTINCT plate_id) AS plates
FROM v GROUP BY CUBE (month, registration_state, violation_code)
"""
