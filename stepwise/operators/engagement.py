"""Engagement depth: answers per taker, milestones, sections, bounces and question stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.functions.columns import order_key, ratio, seconds_between
from stepwise.functions.frames import exact_median
from stepwise.operators.history import PIECE, along, carried, in_pieces, inside
from stepwise.operators.timing import abandoners, integer_mean


def _has_lifecycle():
    return (F.col("start_count") + F.col("resume_count") + F.col("finish_count")) > 0


def answer_depth_population(summary: DataFrame, finished: int = 1, cap: int = 55) -> DataFrame:
    """Visitors with answers and a lifecycle event, by finished flag, below ``cap`` answers."""
    done = (F.col("finish_count") > 0) if finished else (F.col("finish_count") == 0)
    return summary.filter(
        (F.col("answer_count") > 0) & _has_lifecycle() & done & (F.col("answer_count") < cap)
    ).select(C.VISITOR, "answer_count", F.lit(int(finished)).cast("int").alias("finished"))


def answer_buckets(summary: DataFrame, finished: int = 1, low: int = 10, high: int = 28, cap: int = 55) -> DataFrame:
    """One row counting the population below ``low``, within [low, high] and above ``high``."""
    n = F.col("answer_count")
    pop = answer_depth_population(summary, finished, cap)
    return pop.agg(
        F.sum(F.when(n < low, 1).otherwise(0)).cast("long").alias("less_than_10"),
        F.sum(F.when(n.between(low, high), 1).otherwise(0)).cast("long").alias("between_10_28"),
        F.sum(F.when(n > high, 1).otherwise(0)).cast("long").alias("more_than_28"),
    )


def answer_depth_detail(summary: DataFrame, cap: int = 55) -> DataFrame:
    """The finishers behind the buckets, deepest first."""
    return answer_depth_population(summary, 1, cap).orderBy(F.col("answer_count").desc())


def answer_depth_mean(detail: DataFrame) -> DataFrame:
    return integer_mean(detail, "answer_count")


def bounce_visitors(summary: DataFrame) -> DataFrame:
    """Landed, but never started and never opened the full report."""
    return summary.filter(
        (F.col("land_count") > 0) & (F.col("start_count") == 0) & (F.col("report_count") == 0)
    ).select(C.VISITOR, F.col("land_count").alias("visit_count"))


def bounce_histogram(bounces: DataFrame) -> DataFrame:
    """How many bounce visitors landed once, twice, and so on."""
    return bounces.groupBy("visit_count").agg(F.count(F.lit(1)).alias("visit_count_count"))


def _starters(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("start_count") > 0).select(C.VISITOR)


def milestone_completion(
    log: DataFrame,
    summary: DataFrame,
    milestones: tuple[int, ...] = (1, 14, 28, 42, 56),
    max_question: int = 56,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Share of starters whose distinct answered questions reach each milestone."""
    q = F.col("question_sequence")
    # A visitor's set of questions is small and moves as one row, not as one per question.
    progress = log.filter((F.col(C.STEP) == roles.answer) & q.between(1, max_question)).groupBy(C.VISITOR).agg(
        F.size(F.collect_set(q)).alias("progress")
    )
    per_starter = _starters(summary).join(progress, C.VISITOR, "left").select(
        F.coalesce("progress", F.lit(0)).alias("progress")
    )
    row = per_starter.agg(
        F.count(F.lit(1)).alias("starters"),
        *[F.count_if(F.col("progress") >= m).alias(f"m{m}") for m in milestones],
    )
    rows = F.array(
        *[F.struct(F.lit(m).alias("milestone"), F.col(f"m{m}").alias("visitors")) for m in milestones]
    )
    return row.select("starters", F.inline(rows)).select(
        F.col("milestone").cast("int"),
        F.col("visitors").cast("long"),
        ratio("visitors", "starters").alias("rate"),
    )


def section_completion(log: DataFrame, summary: DataFrame, questions: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Starters who answered every question of each section.

    The question catalogue is broadcast into the answer scan when its size check
    passes; a visitor's questions of a section move as one row.
    """
    catalogue = questions.select("question_sequence", "section").distinct()
    sizes = catalogue.groupBy("section").agg(F.count(F.lit(1)).alias("questions"))
    answered = (
        log.filter(F.col(C.STEP) == roles.answer)
        .select(C.VISITOR, "question_sequence")
        .join(catalogue, "question_sequence")
        .groupBy(C.VISITOR, "section")
        .agg(F.size(F.collect_set("question_sequence")).alias("covered"))
    )
    starters = _starters(summary)
    completed = (
        answered.join(starters, C.VISITOR, "left_semi")
        .join(sizes, "section")
        .filter(F.col("covered") == F.col("questions"))
        .groupBy("section")
        .agg(F.count(F.lit(1)).alias("completed"))
    )
    n_starters = starters.select(F.count(F.lit(1))).scalar()
    return (
        sizes.join(completed, "section", "left")
        .select(
            F.col("section").cast("int"),
            F.col("questions").cast("long"),
            n_starters.cast("long").alias("starters"),
            F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
        )
        .withColumn("rate", ratio("completed", "starters"))
    )


def interaction_rates(log: DataFrame) -> DataFrame:
    """Events and reach per (event name, question type) across the clean log."""
    visitors_total = log.select(F.count_distinct(C.VISITOR)).scalar()
    return (
        log.groupBy(C.STEP, "question_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(C.VISITOR).alias("visitors"))
        .withColumn("visitor_rate", ratio(F.col("visitors"), visitors_total))
    )


def question_dropoff(summary: DataFrame, questions: DataFrame) -> DataFrame:
    """The last question each abandoner answered, counted per question."""
    last = abandoners(summary).groupBy(F.col("last_question").alias("question_sequence")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    sections = questions.select("question_sequence", "section")
    # At most one row per question number remains, so the total is a window over it.
    share = ratio(F.col("visitors"), F.sum("visitors").over(Window.partitionBy()))
    return last.join(sections, "question_sequence", "left").select(
        F.col("question_sequence").cast("int"), F.col("section").cast("int"), "visitors", share.alias("share")
    )


def question_timing(log: DataFrame, questions: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per catalogued question: answers, median time taken, and share of re-submissions."""
    t = F.col("time_taken")
    answers = log.filter(F.col(C.STEP) == roles.answer)
    stats = answers.groupBy("question_sequence").agg(
        F.count(F.lit(1)).alias("answers"), F.avg(F.col("is_retrying").cast("double")).alias("retry_rate")
    )
    timed = answers.select("question_sequence", F.when(t >= 0, t).alias("t"))
    medians = exact_median(timed, ["question_sequence"], "t").withColumnRenamed("median", "median_time_taken")
    stats = stats.join(medians, "question_sequence", "left")
    return questions.select("question_sequence", "question_type").join(stats, "question_sequence", "left").select(
        F.col("question_sequence").cast("int"),
        "question_type",
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
        F.col("median_time_taken").cast("double"),
        F.col("retry_rate").cast("double"),
    )


def question_abandon_rate(log: DataFrame, summary: DataFrame, questions: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per catalogued question: who answered it, and who stopped there.

    ``answered`` counts clean visitors with an answer to the question; ``stopped``
    counts visitors who never finished and whose last answer in history order was
    to it.  ``abandon_rate`` is stopped / answered, so questions that lose people
    stand out whatever their position.  Both counts are grouped by question after
    a map-side partial count, so a question every visitor answers is no hot key.
    """
    q = F.col("question_sequence")
    answered = (
        log.filter((F.col(C.STEP) == roles.answer) & q.isNotNull())
        .select(C.VISITOR, q)
        .distinct()
        .groupBy(q)
        .agg(F.count(F.lit(1)).alias("answered"))
    )
    stopped = (
        summary.filter((F.col("finish_count") == 0) & F.col("last_question").isNotNull())
        .groupBy(F.col("last_question").alias("question_sequence"))
        .agg(F.count(F.lit(1)).alias("stopped"))
    )
    return (
        questions.select("question_sequence", "section")
        .join(answered, "question_sequence", "left")
        .join(stopped, "question_sequence", "left")
        .select(
            q.cast("int"),
            F.col("section").cast("int"),
            F.coalesce("answered", F.lit(0)).cast("long").alias("answered"),
            F.coalesce("stopped", F.lit(0)).cast("long").alias("stopped"),
        )
        .withColumn("abandon_rate", ratio("stopped", "answered"))
    )


def section_breaks(questions: DataFrame) -> DataFrame:
    """Each section with a following one: its last question and the next section's first."""
    bounds = questions.groupBy("section").agg(
        F.max("question_sequence").alias("last_question"), F.min("question_sequence").alias("first_question")
    )
    following = Window.orderBy("section")
    # One row per section of the catalogue, so the ordering window is tiny.
    return (
        bounds.withColumn("next_question", F.lead("first_question").over(following))
        .filter(F.col("next_question").isNotNull())
        .select("section", "last_question", "next_question")
    )


def section_break_dropoff(log: DataFrame, summary: DataFrame, questions: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """At each section break: starters who answered the section's last question, and
    how many of them left without answering the next section's first question.

    The break points come from the question catalogue and are broadcast into the
    answer scan when their size check passes; answers are reduced to one flag pair per
    (visitor, break) before the join with the starters.
    """
    breaks = section_breaks(questions)
    points = breaks.select(
        "section", F.col("last_question").alias("question_sequence"), F.lit(True).alias("is_last")
    ).unionByName(
        breaks.select("section", F.col("next_question").alias("question_sequence"), F.lit(False).alias("is_last"))
    )
    starters = _starters(summary)
    per_visitor = (
        log.filter(F.col(C.STEP) == roles.answer)
        .select(C.VISITOR, "question_sequence")
        .join(points, "question_sequence")
        .groupBy(C.VISITOR, "section")
        .agg(F.max(F.col("is_last")).alias("reached"), F.max(~F.col("is_last")).alias("continued"))
        .join(starters, C.VISITOR, "left_semi")
    )
    counts = per_visitor.groupBy("section").agg(
        F.count_if("reached").alias("reached"), F.count_if(F.col("reached") & F.col("continued")).alias("continued")
    )
    n_starters = starters.select(F.count(F.lit(1))).scalar()
    reached = F.coalesce("reached", F.lit(0)).cast("long")
    continued = F.coalesce("continued", F.lit(0)).cast("long")
    return (
        breaks.join(counts, "section", "left")
        .select(
            F.col("section").cast("int"),
            F.col("last_question").cast("int"),
            F.col("next_question").cast("int"),
            n_starters.cast("long").alias("starters"),
            reached.alias("reached"),
            (reached - continued).alias("left"),
        )
        .withColumn("reach_rate", ratio("reached", "starters"))
        .withColumn("left_rate", ratio("left", "reached"))
    )


def answer_gaps(log: DataFrame, roles: Roles = DEFAULT_ROLES, partitions: int | None = None) -> DataFrame:
    """Each answer that follows an earlier answer of the same visitor, with the whole
    seconds since that previous answer (history order; NULL if either time is missing).

    The first answer of a piece follows the last one of the pieces before, so a visitor with
    thousands of answers is spread over many tasks (``partitions`` of them, if given).
    """
    answers = in_pieces(log.filter(F.col(C.STEP) == roles.answer)).select(C.EVENT_ID, C.VISITOR, C.TS, "question_sequence", PIECE)
    if partitions:
        answers = answers.repartition(partitions, C.VISITOR, PIECE)
    time = F.struct(C.TS)  # tells an earlier answer without a time from no earlier answer
    answers = carried(answers, {"last": F.max_by(time, order_key())}, {"_last": F.lag("last").over(along())})
    previous = F.coalesce(F.lag(time).over(inside()), "_last")
    return answers.withColumn("_previous", previous).filter(F.col("_previous").isNotNull()).select(
        C.EVENT_ID, C.VISITOR, "question_sequence", seconds_between(f"_previous.{C.TS}", C.TS).alias("gap_seconds")
    )


def time_between_questions(log: DataFrame, questions: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per catalogued question: how long after the previous answer it is answered.

    ``follow_ups`` counts answers to the question that come after another answer
    of the same visitor; the median and mean are over their known gaps in whole
    seconds.  Unlike ``time_taken`` this needs nothing from the client but event
    times, so it is a pacing signal that survives client changes.
    """
    gap, n = F.col("gap_seconds"), F.col("n")
    counts = answer_gaps(log, roles).groupBy("question_sequence", gap).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.groupBy("question_sequence").agg(
        F.sum(n).alias("follow_ups"),
        ratio(F.sum(gap * n), F.sum(F.when(gap.isNotNull(), n))).alias("mean_gap_seconds"),
        F.percentile(gap, F.lit(0.5), n).alias("median_gap_seconds"),
    )
    return (
        questions.select("question_sequence", "section")
        .join(stats, "question_sequence", "left")
        .select(
            F.col("question_sequence").cast("int"),
            F.col("section").cast("int"),
            F.coalesce("follow_ups", F.lit(0)).cast("long").alias("follow_ups"),
            F.col("median_gap_seconds").cast("double"),
            F.col("mean_gap_seconds").cast("double"),
        )
    )
