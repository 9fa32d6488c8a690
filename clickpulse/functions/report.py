"""Text reports of a ranking, one per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.time import utc_text


def render_reports(ranking: DataFrame, key: str, key_label: str | None = None,
                   count_label: str = "views", header_label: str = "window_end",
                   rank_label: str = "No") -> DataFrame:
    """One ``report`` per ``window_end`` of a ranking (``window_end, row_num, key, cnt``).

    The report is a header line ``<header_label>=yyyy-MM-dd HH:mm:ss`` (UTC), then one line per
    rank in ascending order, ``<rank_label><row_num>: <key_label>=<key> <count_label>=<cnt>``,
    joined by single line feeds with none at the end. A window holds at most the ranking's
    ``n`` rows, so collecting them per window is bounded.
    """
    key_label = key_label or key
    line = F.concat(F.lit(rank_label), F.col("row_num").cast("string"), F.lit(f": {key_label}="),
                    F.col(key).cast("string"), F.lit(f" {count_label}="), F.col("cnt").cast("string"))
    lines = F.array_sort(F.collect_list(F.struct(F.col("row_num"), line.alias("line"))))
    return (ranking.groupBy("window_end")
            .agg(lines.alias("_lines"))
            .select("window_end",
                    F.concat_ws("\n", F.concat(F.lit(f"{header_label}="), utc_text(F.col("window_end"))),
                                F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"))
                    .alias("report")))


def write_reports(reports: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write reports as text files, one report after another in window order, each report's
    lines as written; by default an existing path is never replaced."""
    reports.orderBy("window_end").select("report").write.mode(mode).text(path)
