"""Run-health analytics over pipeline console lines.

Lines are ``(source, seq, logged_at, message)``; a source is one container replica. The
runner writes markers such as ``Pipeline iniciado.`` and ``Pipeline concluido com
sucesso.``; stages write ``[stage] text`` lines. Time windows end at ``as_of`` (UTC) and
are filters on ``logged_at``, which Parquet scans push down.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.clock import instant_literal, minute_number, to_datetime, utc_date
from freightlens.functions.text import contains_word
from freightlens.operators.windows import carry_forward, running_sum

START_MARKER = "Pipeline iniciado."
SUCCESS_MARKER = "Pipeline concluido com sucesso."
ERROR_MARKER = "Pipeline encerrado com erro."
FAILURE_MARKER = "Falha na etapa"
UPLOAD_MARKER = "[sharepoint] upload concluido com sucesso"
FAILURE_STAGES = ("hapag", "maersk", "comparison", "upload")
LONG_RUN_MINUTES = 300
SEQ_CHUNK = 100_000  # lines per ordered-scan chunk within a source


def _icontains(c: Column, text: str) -> Column:
    return F.lower(c).contains(text.lower())


def in_window(logs: DataFrame, as_of, days: int) -> DataFrame:
    """Lines with ``as_of - days < logged_at <= as_of``."""
    end = to_datetime(as_of)
    return logs.filter(
        (F.col("logged_at") > instant_literal(end - timedelta(days=days))) & (F.col("logged_at") <= instant_literal(end))
    )


def recent_run_logs(logs: DataFrame, as_of, n: int = 50) -> DataFrame:
    """The newest ``n`` lines naming ``Pipeline`` in the 7 days up to ``as_of`` (a top-k report)."""
    lines = in_window(logs, as_of, 7).filter(contains_word(F.col("message"), "Pipeline"))
    return lines.orderBy(F.col("logged_at").desc(), F.col("source").asc(), F.col("seq").desc()).limit(n).select(
        "logged_at", "source", "seq", "message"
    )


def failure_stage(message: Column) -> Column:
    stage = F.lit("other")
    for s in reversed(FAILURE_STAGES):
        stage = F.when(contains_word(message, s), F.lit(s)).otherwise(stage)
    return stage


def is_failure_line(message: Column) -> Column:
    """True for stage-failure lines (``Falha na etapa``, any case)."""
    return _icontains(message, FAILURE_MARKER)


def failure_lines(logs: DataFrame) -> DataFrame:
    return logs.filter(is_failure_line(F.col("message"))).withColumn("stage", failure_stage(F.col("message")))


def failures_by_stage(logs: DataFrame, as_of) -> DataFrame:
    """Stage-failure lines of the last 7 days counted by the first stage they name."""
    return failure_lines(in_window(logs, as_of, 7)).groupBy("stage").agg(F.count(F.lit(1)).alias("failures"))


def finish_lines(logs: DataFrame) -> DataFrame:
    m = F.col("message")
    return logs.filter(_icontains(m, SUCCESS_MARKER) | _icontains(m, ERROR_MARKER)).withColumn(
        "status", F.when(_icontains(m, "sucesso"), F.lit("success")).otherwise(F.lit("error"))
    )


def run_success_rate(logs: DataFrame, as_of) -> DataFrame:
    """Finished runs of the last 30 days: totals and the success percentage (0 without runs)."""
    fin = finish_lines(in_window(logs, as_of, 30))
    agg = fin.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(F.col("status") == "error").alias("error"),
    )
    return agg.select(
        "total",
        "success",
        "error",
        F.coalesce(F.try_divide(F.col("success") * 100.0, F.col("total")), F.lit(0.0)).cast("double").alias("success_rate"),
    )


def run_durations_all(logs: DataFrame) -> DataFrame:
    """Every distinct start paired with the earliest finish at or after it in the same source.

    A forward as-of join written as a reverse carry-forward over starts and finishes,
    chunked by day so one busy source still scans in parallel.
    """
    m = F.col("message")
    starts = (
        logs.filter(_icontains(m, START_MARKER))
        .select("source", "logged_at")
        .distinct()
        .select("source", "logged_at", F.lit(0).alias("kind"), F.lit(None).cast("struct<t:timestamp,s:string>").alias("fin"))
    )
    fins = finish_lines(logs).select(
        "source", "logged_at", F.lit(1).alias("kind"), F.struct(F.col("logged_at").alias("t"), F.col("status").alias("s")).alias("fin")
    )
    events = starts.unionByName(fins)
    micros = F.unix_micros("logged_at")
    # Descending time; at equal times the finish comes first so a start sees it.
    order = -(micros * 2 + F.col("kind"))
    chunk = -F.floor(micros / (86_400 * 1_000_000))
    paired = carry_forward(events, "source", order, F.col("fin"), chunk, "next_fin")
    return paired.filter((F.col("kind") == 0) & F.col("next_fin").isNotNull()).select(
        "source",
        F.col("logged_at").alias("run_start"),
        F.col("next_fin.t").alias("run_end"),
        F.col("next_fin.s").alias("status"),
        (minute_number(F.col("next_fin.t")) - minute_number(F.col("logged_at"))).cast("bigint").alias("duration_min"),
    )


def run_durations(logs: DataFrame, as_of) -> DataFrame:
    """Runs started in the last 7 days with their finish, status and minutes (finishes also in the window)."""
    return run_durations_all(in_window(logs, as_of, 7))


def upload_events(logs: DataFrame, as_of) -> DataFrame:
    """Successful price-list uploads of the last 7 days, newest first."""
    lines = in_window(logs, as_of, 7).filter(_icontains(F.col("message"), UPLOAD_MARKER))
    return lines.select("logged_at", "message").orderBy(F.col("logged_at").desc())


def _daily_runs(logs: DataFrame) -> DataFrame:
    runs = run_durations_all(logs)
    prev = F.lag("status").over(Window.partitionBy("source").orderBy("run_start"))
    return runs.withColumn("day", utc_date(F.col("run_start"))).withColumn(
        "repeat_failure", (F.col("status") == "error") & F.coalesce(prev == "error", F.lit(False))
    )


def run_kpis(logs: DataFrame) -> DataFrame:
    """Daily run health over the whole log: runs, success rate, mean and p95 minutes, long runs, repeated failures."""
    return _daily_runs(logs).groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.count_if(F.col("status") == "success") * 100.0 / F.count(F.lit(1))).alias("success_rate"),
        F.avg("duration_min").cast("double").alias("avg_min"),
        F.percentile(F.col("duration_min"), 0.95).cast("double").alias("p95_min"),
        F.count_if(F.col("duration_min") > LONG_RUN_MINUTES).alias("long_runs"),
        F.count_if("repeat_failure").alias("repeat_failures"),
    )


def approx_run_duration_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily median and p95 run minutes from a mergeable quantile sketch (rank error about 1/accuracy)."""
    runs = run_durations_all(logs).withColumn("day", utc_date(F.col("run_start")))
    q = F.percentile_approx(F.col("duration_min"), [0.5, 0.95], accuracy)
    return runs.groupBy("day").agg(F.count(F.lit(1)).alias("runs"), q.alias("q")).select(
        "day", "runs", F.col("q")[0].cast("double").alias("p50_min"), F.col("q")[1].cast("double").alias("p95_min")
    )


# Ordered keyword rules (substring, case-insensitive). The first matching rule wins.
STAGE_KEYWORDS = (
    ("hapag", ("hapag",)),
    ("maersk", ("maersk",)),
    ("comparison", ("comparison", "comparacao", "quote_comparison")),
    ("upload", ("sharepoint", "upload")),
    ("runner", ("pipeline", "runner")),
)
STATUS_KEYWORDS = (
    ("error", ("error", "erro", "falha", "exception", "traceback", "failed")),
    ("ok", ("ok", "sucesso", "concluido", "done", "extracted", "captured")),
    ("warning", ("warning", "aviso", "slow", "security check")),
    ("progress", ("loading", "opening", "searching", "selecting", "page ", "uploading", "retrying", "waiting", "iniciado")),
)


def _keyword_rule(message: Column, rules) -> Column:
    low = F.lower(message)
    out = None
    for label, words in rules:
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def classify_log_lines(logs: DataFrame) -> DataFrame:
    """Stage and status of every line.

    The stage is the ``[stage]`` prefix, else the first stage keyword, else the stage of
    the previous line of the same source. Status rules are tried in order: error, ok,
    warning, progress; anything else is info.
    """
    m = F.col("message")
    prefix = F.regexp_extract(m, r"^\s*\[([^\]]+)\]", 1)
    own = F.when(prefix != "", F.lower(prefix)).otherwise(_keyword_rule(m, STAGE_KEYWORDS))
    status = F.coalesce(_keyword_rule(m, STATUS_KEYWORDS), F.lit("info"))
    lines = logs.withColumn("own_stage", own).withColumn("status", status)
    chunk = F.floor(F.col("seq") / SEQ_CHUNK)
    filled = carry_forward(lines, "source", F.col("seq"), F.col("own_stage"), chunk, "stage")
    return filled.select("source", "seq", "logged_at", "message", "stage", "status")


def log_transitions(logs: DataFrame) -> DataFrame:
    """Per run (lines from one ``Pipeline iniciado.`` to the next, per source): stage/status changes.

    Info lines are noise and dropped; consecutive repeats of the same (stage, status)
    collapse into one. Each run is bounded, so the last window is partitioned by run.
    """
    classified = classify_log_lines(logs.dropDuplicates(["source", "seq"]))
    chunk = F.floor(F.col("seq") / SEQ_CHUNK)
    is_start = _icontains(F.col("message"), START_MARKER).cast("int")
    with_run = running_sum(classified, "source", F.col("seq"), is_start, chunk, "run_no")
    steps = with_run.filter(F.col("status") != "info")
    w = Window.partitionBy("source", "run_no").orderBy("seq")
    prev = F.lag(F.struct("stage", "status")).over(w)
    changed = prev.isNull() | (prev != F.struct("stage", "status"))
    return (
        steps.withColumn("_changed", changed)
        .filter("_changed")
        .withColumn("step", F.row_number().over(w))
        .select("source", "run_no", "step", "seq", "logged_at", "stage", "status", "message")
    )
