"""The file-to-report job: dataset folders of text numbers in, mixture reports out.

A folder is fitted only when every line of every file in it parses as a
finite decimal; otherwise it is recorded as failed with its first bad line.
The fit uses k = 4 and tol = 0.1 with a start drawn by the MD5 of
``'0:<file_name>:<line_no>'``, and the report floors mean, std and weight to
three decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.functions.mixture import floor3
from normix.functions.parsing import STATUS_BLANK, STATUS_MALFORMED, STATUS_NON_FINITE, STATUS_OK
from normix.operators.em import FitOutput
from normix.operators.models import component_slots, widen
from normix.operators.scoring import score_rows
from normix.plans.fitting import fit_seeded, label_under_fit
from normix.session import broadcast_if_small, output_dir, stored, write_table
from normix.sources.tables import load
from normix.sources.text import parse_lines, read_value_files

FOLDER_K = 4
FOLDER_TOL = 0.1
MIN_DISTINCT_READY = 4
REASON_BAD_LINE = "bad_line"


def read_values(value_lines: DataFrame) -> DataFrame:
    """Each line (``file_name`` and ``line_no`` are unique) with its parsed value and status."""
    return parse_lines(value_lines)


def profile_text_folders(value_lines: DataFrame) -> DataFrame:
    """Per folder: files, lines, lines per status, and a profile of the valid values."""
    parsed = parse_lines(value_lines)
    st = F.col("status")
    ok_x = F.when(st == STATUS_OK, F.col("x"))
    prof = parsed.groupBy("dataset").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(ok_x).alias("n_ok"),
        F.count(F.when(st == STATUS_BLANK, True)).alias("n_blank"),
        F.count(F.when(st == STATUS_MALFORMED, True)).alias("n_malformed"),
        F.count(F.when(st == STATUS_NON_FINITE, True)).alias("n_non_finite"),
        F.count_distinct(F.when(ok_x == 0, F.lit(0.0)).otherwise(ok_x)).alias("_nd"),
        F.avg(ok_x).alias("mean"),
        F.stddev_pop(ok_x).alias("std_pop"),
    )
    return prof.select(
        "dataset",
        "n_files",
        "n_lines",
        "n_ok",
        "n_blank",
        "n_malformed",
        "n_non_finite",
        F.when(F.col("n_ok") > 0, F.col("_nd")).alias("n_distinct"),
        "mean",
        "std_pop",
        ((F.col("n_ok") == F.col("n_lines")) & (F.col("_nd") >= MIN_DISTINCT_READY)).alias("fit_ready"),
    )


def failed_folders(parsed: DataFrame) -> DataFrame:
    """Folders with a line that is not a finite number: the first such line, and how many there are."""
    bad = parsed.where(F.col("status") != STATUS_OK)
    failed = bad.groupBy("dataset").agg(F.min(F.struct("file_name", "line_no")).alias("_first"), F.count(F.lit(1)).alias("n_bad"))
    return stored(
        failed.select(
            "dataset", F.lit(REASON_BAD_LINE).alias("reason"), F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"), "n_bad"
        )
    )


def folder_fits(value_lines: DataFrame, **kw) -> tuple[FitOutput, DataFrame, DataFrame]:
    """Fit every folder whose lines are all valid.

    Returns the fit, the failed folders (with the first bad file and line)
    and the parsed lines of the fitted candidates.
    """
    parsed = parse_lines(value_lines)
    failed = failed_folders(parsed)
    good = parsed.join(broadcast_if_small(failed.select("dataset")), "dataset", "left_anti")
    values = good.select(
        "dataset", "file_name", "line_no", F.col("x").alias("value"), F.lit(FOLDER_K).alias("k_req"), F.lit(FOLDER_TOL).alias("tol")
    )
    out = fit_seeded(values, ["dataset"], k_max=FOLDER_K, id_cols=("file_name", "line_no"), **kw)
    return out, failed, good


def floored_report(components: DataFrame) -> DataFrame:
    """The report table: mean, std and weight floored to 3 decimals."""
    return components.select(
        "dataset",
        "component",
        floor3(F.col("mean")).alias("mean"),
        floor3(F.col("std")).alias("std"),
        floor3(F.col("weight")).alias("weight"),
        "n_iter",
        "n_rows",
        "tol",
        "log_likelihood",
        "converged",
    )


def load_text_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Write every line of the text files at or below ``path`` to ``table``, with its file and line number."""
    return write_table(read_value_files(spark, path).select("file_name", "line_no", "line"), table)


def fit_text(spark: SparkSession, path: str, report: str, k: int = FOLDER_K, tol: float = FOLDER_TOL) -> DataFrame:
    """Fit one mixture of ``k`` components to the numbers in all text files at or below ``path``; write the floored report.

    Raises an error that names the first line that isn't a finite number, and
    one if there are fewer than ``k`` distinct values or a component collapses.
    """
    lines = read_value_files(spark, path).withColumn("dataset", F.lit(path))
    parsed = parse_lines(lines)
    for bad in failed_folders(parsed).collect():
        raise ValueError(f"{bad.n_bad} lines are not finite numbers, the first in {bad.file_name}, line {bad.line_no}")
    values = parsed.select("dataset", "file_name", "line_no", F.col("x").alias("value"), F.lit(k).alias("k_req"), F.lit(float(tol)).alias("tol"))
    out = fit_seeded(values, ["dataset"], k_max=k, id_cols=("file_name", "line_no"))
    fitted = write_table(floored_report(out.components).drop("dataset"), report)
    if fitted.isEmpty():
        raise ValueError(f"no fit of {k} components: {[r.reason for r in out.rejects.collect()] or 'no values'}")
    return fitted


def score_text_folders(value_lines: DataFrame, folder_requests: DataFrame, folder_models: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Label every value of the requested folders under the published fit that each request names.

    Returns the labelled lines, the folders that fail because of a line that is
    not a finite number, and the requests whose fit is not published.
    """
    slots = component_slots(folder_models)
    asked = stored(folder_requests.select("dataset", "model_id").join(widen(folder_models, ["model_id"], slots), "model_id", "left"))
    parsed = parse_lines(value_lines.join(broadcast_if_small(asked.select("dataset")), "dataset", "left_semi"))
    failed = failed_folders(parsed)
    good = parsed.join(broadcast_if_small(failed.select("dataset")), "dataset", "left_anti")
    s = score_rows(good.join(broadcast_if_small(asked.where("k IS NOT NULL")), "dataset"), slots, x="x")
    labelled = s.df.select("file_name", "line_no", "dataset", "model_id", "x", s.label().alias("label"), s.log_density().alias("log_density"))
    return labelled, failed, asked.where("k IS NULL").select("dataset", "model_id")


def run_read_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line; write the lines that are not ok to a quarantine table."""
    (lines,) = load(spark, tables_dir, "value_lines")
    folder = output_dir(spark, "read_values", out_dir)
    parsed = write_table(read_values(lines), f"{folder}/parsed")
    write_table(parsed.where(F.col("status") != STATUS_OK), f"{folder}/quarantine")
    return parsed


def run_profile_text_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    (lines,) = load(spark, tables_dir, "value_lines")
    return profile_text_folders(lines)


def run_fit_text_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every valid folder; write failed folders, rejects and the floored report."""
    (lines,) = load(spark, tables_dir, "value_lines")
    folder = output_dir(spark, "fit_text_folders", out_dir)
    out, failed, _ = folder_fits(lines)
    write_table(failed, f"{folder}/failed_folders")
    write_table(out.rejects, f"{folder}/rejects")
    return write_table(floored_report(out.components), f"{folder}/report")


def run_classify_text_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every valid folder and write each line's value with its most probable component."""
    (lines,) = load(spark, tables_dir, "value_lines")
    folder = output_dir(spark, "classify_text_folders", out_dir)
    out, failed, good = folder_fits(lines)
    models = write_table(out.components, f"{folder}/models")
    rows = good.select("dataset", "file_name", "line_no", F.col("x").alias("value"))
    labelled = label_under_fit(rows, models, ["dataset"], FOLDER_K)
    return write_table(
        labelled.select("file_name", "line_no", "dataset", F.col("value").alias("x"), "label"), f"{folder}/labelled"
    )


def run_score_text_folders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the requested folders; write failed folders, requests without a fit and the labelled lines."""
    folder = output_dir(spark, "score_text_folders", out_dir)
    labelled, failed, missing = score_text_folders(*load(spark, tables_dir, "value_lines", "folder_requests", "folder_models"))
    write_table(failed, f"{folder}/failed_folders")
    write_table(missing, f"{folder}/missing_fits")
    return write_table(labelled, f"{folder}/labelled")


# Expected-result SQL (DuckDB) for the line parse: trim U+0000..U+0020, then classify.
PARSED_LINES_SQL = r"""
WITH l AS (
  SELECT DISTINCT dataset, file_name, line_no,
         regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM value_lines
),
c AS (
  SELECT *, regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS lit,
         t IN ('NaN', 'Infinity', '+Infinity', '-Infinity') AS word
  FROM l
),
p AS (
  SELECT dataset, file_name, line_no,
         CASE WHEN lit OR word THEN TRY_CAST(t AS DOUBLE) END AS x,
         CASE WHEN length(t) = 0 THEN 'blank'
              WHEN lit AND isfinite(TRY_CAST(t AS DOUBLE)) THEN 'ok'
              WHEN lit OR word THEN 'non_finite'
              ELSE 'malformed' END AS status
  FROM c
)
"""

READ_VALUES_SQL = PARSED_LINES_SQL + """
SELECT dataset, file_name, line_no, x, status FROM p
"""

PROFILE_TEXT_FOLDERS_SQL = PARSED_LINES_SQL + """
SELECT dataset, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE status = 'non_finite') AS n_non_finite,
       CASE WHEN count(*) FILTER (WHERE status = 'ok') > 0
            THEN count(DISTINCT CASE WHEN x = 0 THEN 0.0 ELSE x END) FILTER (WHERE status = 'ok') END AS n_distinct,
       avg(x) FILTER (WHERE status = 'ok') AS mean,
       stddev_pop(x) FILTER (WHERE status = 'ok') AS std_pop,
       count(*) FILTER (WHERE status = 'ok') = count(*)
         AND count(DISTINCT CASE WHEN x = 0 THEN 0.0 ELSE x END) FILTER (WHERE status = 'ok') >= 4 AS fit_ready
FROM p GROUP BY dataset
"""

SCORE_TEXT_FOLDERS_SQL = PARSED_LINES_SQL + """,
bad AS (SELECT DISTINCT dataset FROM p WHERE status <> 'ok'),
lt AS (
  SELECT p.file_name, p.line_no, p.dataset, q.model_id, p.x, m.component,
         ln(m.weight) - ln(m.std) - 0.5 * ln(2 * pi()) - 0.5 * pow((p.x - m.mean) / m.std, 2) AS l
  FROM p JOIN folder_requests q USING (dataset) JOIN folder_models m USING (model_id)
  WHERE p.dataset NOT IN (SELECT dataset FROM bad)
),
t AS (SELECT file_name, line_no, max(l) AS top FROM lt GROUP BY ALL)
SELECT file_name, line_no, any_value(dataset) AS dataset, any_value(model_id) AS model_id, any_value(x) AS x,
       CAST(min(component) FILTER (WHERE l = top) AS INTEGER) AS label,
       any_value(top) + ln(sum(exp(l - top))) AS log_density
FROM lt JOIN t USING (file_name, line_no) GROUP BY file_name, line_no
"""
