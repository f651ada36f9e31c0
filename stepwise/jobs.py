"""Jobs over a folder of parquet tables.

Each job takes a Spark session and a folder holding `tutor_log`,
`excluded_transactions`, `split_roster` and `column_policy` (one parquet file or
folder each) and returns a lazy DataFrame. Jobs that must write (the dataset
writers) write under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, DROP_CATEGORIES, HINT_DETAIL, ColumnPolicy
from stepwise.functions import decode_label as decode_label_expr
from stepwise.functions import duration_seconds, null_tokens, parse_date, parse_time, present, recode_values
from stepwise.functions import split_timestamp as split_timestamp_expr
from stepwise.functions import truncate_time as truncate_time_expr
from stepwise.operators import attributes, columns, filters, graph, leaks, quality, reports, splits
from stepwise.operators.positions import with_position
from stepwise.operators.sequences import event_order
from stepwise.plans import classifier, cleaning, engineering, erasure, feature_sets, learning, practice, prepare, splitting, tracing
from stepwise.plans.cleaning import CleanedLog
from stepwise.session import checkpoint_dir, scratch_path, settled
from stepwise.sources import export, types
from stepwise.sources.publish import publish

CFG = DEFAULT_CONFIG
C = CFG.cols
IDS = [C.src_row, C.transaction, C.student, C.session, "age_src_row"]


# ---------------------------------------------------------------- tables


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "tutor_log")


def excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "excluded_transactions")


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "split_roster")


def policy(spark: SparkSession, data_dir: str) -> ColumnPolicy:
    """The column policy table of the folder (metadata: one row per export column)."""
    return cleaning.load_policy(spark, f"{data_dir.rstrip('/')}/column_policy.parquet")


def _log(spark: SparkSession, data_dir: str) -> CleanedLog:
    return cleaning.clean_log(raw_log(spark, data_dir), excluded(spark, data_dir), policy(spark, data_dir), CFG)


def _nulled(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({n: null_tokens(n, CFG.null_tokens) for n in names})


# ---------------------------------------------------------------- cleaning


def validate_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy column with its category and whether the log has it (exact name).

    Fails before any row is read when a column the cleaning uses or drops is
    absent; a missing pass-through column is only reported.
    """
    log_cols = set(raw_log(spark, data_dir).columns)
    pol = policy(spark, data_dir)
    checked_categories = {*DROP_CATEGORIES, HINT_DETAIL, "used"}
    absent = [name for name, cat in pol.entries if cat in checked_categories and name not in log_cols]
    if absent:
        raise columns.MissingColumnsError(f"log lacks columns the cleaning uses or drops: {absent}")
    report = table(spark, data_dir, "column_policy").select("column_name", "category").distinct()
    have = spark.createDataFrame([(c,) for c in sorted(log_cols)], "column_name string").withColumn("present", F.lit(True))
    return report.join(F.broadcast(have), "column_name", "left").select(
        "column_name", "category", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log without the columns the policy marks empty, constant, uninformative, sparse or leakage."""
    pol = policy(spark, data_dir)
    return columns.drop_columns(raw_log(spark, data_dir), pol.of(*DROP_CATEGORIES))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and tutor event time under the names the engineered table uses (the log's own time is dropped)."""
    df = raw_log(spark, data_dir).select(C.transaction, C.export_row, C.duration, C.event_time)
    return columns.rename_columns(df, {C.duration: C.step_duration, C.event_time: C.time})


def exclude_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose transaction is not on the exclusion list."""
    df = filters.exclude_ids(raw_log(spark, data_dir), C.transaction, excluded(spark, data_dir))
    return df.select(C.export_row, C.transaction, C.student)


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that carry an outcome label (any present text)."""
    df = filters.drop_unlabelled(raw_log(spark, data_dir), C.outcome, CFG.null_tokens)
    return df.select(C.export_row, C.transaction, C.outcome)


def route_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled log rows, flagged as survey answers or not; together they are exactly the input."""
    df = filters.drop_unlabelled(raw_log(spark, data_dir), C.outcome, CFG.null_tokens)
    df = _nulled(df, C.problem)
    return df.select(
        C.export_row, C.transaction, C.problem,
        F.col(C.problem).eqNullSafe(F.lit(CFG.values.survey_problem)).alias("is_survey"),
    )


def drop_hint_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that are not hint requests; rows with no response type stay."""
    df = _nulled(raw_log(spark, data_dir), C.response_type)
    df = filters.drop_hint_requests(df, C.response_type, CFG.values.hint_request)
    return df.select(C.export_row, C.transaction, C.response_type)


def drop_control_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that are not submit or done button presses; rows with no selection stay."""
    df = _nulled(raw_log(spark, data_dir), C.selection)
    df = filters.drop_control_events(df, C.selection, CFG.values.control_selections)
    return df.select(C.export_row, C.transaction, C.selection)


def recode_problem_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem names with the old name of a tutor unit merged into its current name."""
    df = _nulled(raw_log(spark, data_dir), C.problem)
    return df.select(C.export_row, C.transaction, recode_values(C.problem, CFG.values.problem_recodes).alias(C.problem))


def clean_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Cleaned attempts: labelled, gradable, not excluded, `src_row` first and the label last.

    With a `target`, they are written there as header CSV and read back.
    """
    cleaned = _log(spark, data_dir).cleaned
    return _written(cleaned, cleaned, target) if target else cleaned


def _written(df: DataFrame, ordered: DataFrame, target: str) -> DataFrame:
    export.write_csv(ordered, target)
    return export.read_csv(df.sparkSession, target, df.schema)


def move_label_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table with the outcome label as its last column."""
    return columns.move_last(clean_log(spark, data_dir), C.outcome)


def extract_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled survey answers set aside while cleaning (the source of sex and age)."""
    return _log(spark, data_dir).survey


def repair_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export header position with the name a spreadsheet-style reader gives it."""
    return export.repair_headers(table(spark, data_dir, "column_policy"))


# ---------------------------------------------------------------- time, numbers, labels


def _timed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _nulled(raw_log(spark, data_dir), C.event_time)
    date_token, time_token = split_timestamp_expr(C.event_time)
    return df.where(F.col(C.event_time).isNotNull() & (F.instr(C.event_time, " ") > 0)).select(
        C.export_row, C.transaction, date_token.alias("date_token"), time_token.alias("time_token")
    )


def split_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date token and time token of every present event time that contains a space."""
    return _timed_log(spark, data_dir)


def truncate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time tokens cut to the precision the ordering uses (last ':' field removed)."""
    df = _timed_log(spark, data_dir)
    return df.select(C.export_row, C.transaction, "time_token", truncate_time_expr("time_token").alias("minute_token"))


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date of each event (null when the date token is not a date)."""
    df = _timed_log(spark, data_dir)
    return df.select(C.export_row, C.transaction, parse_date("date_token").alias("new_date"))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truncated time of day of each event as zero-padded, sortable text."""
    df = _timed_log(spark, data_dir)
    return df.select(C.export_row, C.transaction, parse_time(truncate_time_expr("time_token")).alias("new_time"))


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step's duration in seconds (null when missing or unreadable)."""
    df = raw_log(spark, data_dir)
    dur = duration_seconds(null_tokens(C.duration, CFG.null_tokens))
    return df.select(C.export_row, C.transaction, C.duration, dur.alias(C.step_duration))


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of each cleaned attempt as 1 (correct) or 0 (incorrect); other labels stop the job."""
    df = engineering.with_numbers(clean_log(spark, data_dir), CFG)
    return df.select(C.src_row, C.transaction, C.outcome, F.col(engineering.LABEL).cast("int").alias("label"))


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 label turned back into the outcome text."""
    df = encode_label(spark, data_dir)
    return df.select(
        C.src_row, C.transaction, "label",
        decode_label_expr("label", CFG.values.correct, CFG.values.incorrect).alias("outcome_text"),
    )


# ---------------------------------------------------------------- demographics


def survey_answers_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey answers to the sex and age questions, with the question they answer."""
    v = CFG.values
    df = extract_survey_rows(spark, data_dir)
    question = F.when(F.col(C.selection) == v.sex_question, "sex").when(F.col(C.selection) == v.age_question, "age")
    return df.where(question.isNotNull()).select(
        C.src_row, C.student, question.alias("question"), F.col(C.input).alias("answer")
    )


def sex_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's sex: their last answer in file order, even when it is missing."""
    return attributes.sex_lookup(extract_survey_rows(spark, data_dir), CFG)


def age_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted numeric age answer per student (first character a digit)."""
    return attributes.age_answers(extract_survey_rows(spark, data_dir), CFG)


def select_student_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted age answers reduced to the student and answer text used for the age join."""
    return age_answers(spark, data_dir).select(C.student, F.col("age_text").alias("age"))


def attach_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned attempt with its student's sex."""
    log = _log(spark, data_dir)
    df = attributes.attach_attribute(log.cleaned, attributes.sex_lookup(log.survey, CFG), C.student)
    return df.select(C.src_row, C.transaction, C.student, "sex")


def _ages(survey: DataFrame) -> DataFrame:
    return attributes.age_answers(survey, CFG).select(C.student, F.col(C.src_row).alias("age_src_row"), "age")


def attach_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned attempt once per accepted age answer of its student (or once with no age)."""
    log = _log(spark, data_dir)
    df = attributes.attach_answers(log.cleaned, _ages(log.survey), C.student, "keep")
    return df.select(C.src_row, C.transaction, C.student, "age_src_row", "age")


def attach_age_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned attempt once, with age from its student's last accepted answer."""
    log = _log(spark, data_dir)
    df = attributes.attach_answers(log.cleaned, _ages(log.survey), C.student, "last")
    return df.select(C.src_row, C.transaction, C.student, "age")


def _demographic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    df = engineering.prepare_attempts(log.cleaned, CFG)
    return engineering.add_ages(df, log.survey, CFG, "keep")


def add_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned attempt with sex and age, one copy per accepted age answer."""
    log = _log(spark, data_dir)
    df = engineering.add_demographics(log.cleaned, log.survey, CFG, "keep")
    return df.select(C.src_row, C.transaction, C.student, "age_src_row", "sex", "age")


def age_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose several accepted age answers multiply their engineered rows."""
    log = _log(spark, data_dir)
    return reports.age_fanout_report(log.cleaned, attributes.age_answers(log.survey, CFG), CFG)


# ---------------------------------------------------------------- running features


def session_running_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent so far in the attempt's student-session, at each attempt."""
    df = engineering.add_running_features(_demographic_rows(spark, data_dir), CFG)
    return df.select(*IDS, "problem_duration")


def student_running_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the student has spent so far across all sessions, at each attempt."""
    df = engineering.add_running_features(_demographic_rows(spark, data_dir), CFG)
    return df.select(*IDS, "total_duration")


def running_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct attempts so far per student-session and per student."""
    df = engineering.running_counts(_demographic_rows(spark, data_dir), CFG)
    return df.select(*IDS, "problem_correct", "total_correct")


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based attempt number within the student-session and within the student."""
    df = engineering.running_counts(_demographic_rows(spark, data_dir), CFG)
    return df.select(*IDS, "problem_count", "total_count")


def session_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share correct so far in the student-session, including the current attempt."""
    df = engineering.add_running_features(_demographic_rows(spark, data_dir), CFG)
    return df.select(*IDS, "problem_pc")


def student_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share correct so far for the student, including the current attempt."""
    df = engineering.add_running_features(_demographic_rows(spark, data_dir), CFG)
    return df.select(*IDS, "total_pc")


def prior_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free share correct: only attempts before the current one, per session and student."""
    df = engineering.add_running_features(_demographic_rows(spark, data_dir), CFG, include_current=False)
    return df.select(*IDS, F.col("problem_pc").alias("prior_problem_pc"), F.col("total_pc").alias("prior_total_pc"))


# ---------------------------------------------------------------- step order


def step_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step number in each kept attempt's selection (attempts with a session)."""
    df = clean_log(spark, data_dir).where(F.col(C.session).isNotNull())
    df = engineering.with_step_number(df, CFG)
    return df.select(C.src_row, C.transaction, C.selection, "step_number")


def _step_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineering.add_step_order(_demographic_rows(spark, data_dir), CFG)


def previous_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step number of the previous row of the same session id (ordered by student, then time)."""
    df = _step_rows(spark, data_dir)
    return df.select(
        C.src_row, C.transaction, C.session, "age_src_row", "step_number", F.col("previous_step").cast("int")
    )


def step_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in step number from the previous row of the same session id."""
    return _step_rows(spark, data_dir).select(C.src_row, C.transaction, C.session, "age_src_row", "step_delta")


def classify_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kind of move each step change represents."""
    return _step_rows(spark, data_dir).select(
        C.src_row, C.transaction, C.session, "age_src_row", "step_delta", "step_order"
    )


def add_step_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step order of each attempt with a session (First, Same, Next, Skip Ahead, Skip Back)."""
    return _step_rows(spark, data_dir).select(
        C.src_row, C.transaction, C.student, C.session, "age_src_row", "step_order"
    )


def distinct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct session ids in order of first appearance in the engineering order."""
    df = engineering.with_event_time(clean_log(spark, data_dir), CFG).where(F.col(C.session).isNotNull())
    first = F.min(
        F.struct(
            F.col(C.student).isNull().alias("k0"),
            F.col(C.student).alias("k1"),
            F.col("new_date").alias("k2"),
            F.col("new_time").alias("k3"),
            F.col(C.src_row).alias("k4"),
        )
    )
    sessions = df.groupBy(C.session).agg(first.alias("f"))
    ranked = with_position(sessions, [F.col("f"), F.col(C.session)], "first_rank")
    return ranked.select(C.session, F.col("f.k4").alias("first_src_row"), "first_rank")


# ---------------------------------------------------------------- engineered table


def engineer_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Engineered attempts: time, sex, age (one copy per accepted answer), running features, step order.

    With a `target`, they are written there as header CSV, sorted by student, date and time, and read back.
    """
    log = _log(spark, data_dir)
    if not target:
        return engineering.engineer_features(log.cleaned, log.survey, CFG)
    checkpoint_dir(spark)
    full = engineering.engineer_features(log.cleaned, log.survey, CFG, keep_internal=True).checkpoint()
    df = full.select(*prepare.engineer_features_columns(full))
    return _written(df, engineering.sort_engineered(full, CFG).select(df.columns), target)


def engineer_features_by_session_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered attempts whose step order never compares students who share a session id."""
    log = _log(spark, data_dir)
    return engineering.engineer_features(log.cleaned, log.survey, CFG, steps_per_student=True)


def engineer_features_last_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered attempts with age from the student's last accepted answer, so no attempt repeats."""
    log = _log(spark, data_dir)
    return engineering.engineer_features(log.cleaned, log.survey, CFG, duplicates="last")


def engineer_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered attempts whose shares correct use only earlier attempts (safe to train on)."""
    log = _log(spark, data_dir)
    return engineering.engineer_features(log.cleaned, log.survey, CFG, include_current=False)


def sort_engineered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engineered row's 1-based position in the chronologically sorted engineered file."""
    log = _log(spark, data_dir)
    df = engineering.engineer_features(log.cleaned, log.survey, CFG, keep_internal=True).select(
        C.src_row, C.transaction, C.student, "new_date", "new_time", "age_src_row", "__seq"
    )
    order = [F.col(C.student).asc_nulls_last(), *event_order(CFG)]
    ranked = with_position(df, order, "position")
    return ranked.select("position", C.src_row, C.transaction, C.student, "new_date", "new_time")


# ---------------------------------------------------------------- reports


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student-session: attempts, time spent, share correct and first date."""
    return reports.session_summary(engineer_features(spark, data_dir), CFG)


def step_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each kind of step move occurs per problem, and by how many students."""
    return reports.step_order_counts(engineer_features(spark, data_dir), CFG)


def demographic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share correct by reported sex and age."""
    return reports.demographic_accuracy(engineer_features(spark, data_dir), CFG)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile step duration per problem."""
    return reports.approx_duration_quantiles(clean_log(spark, data_dir), CFG)


def approx_students_per_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct students per problem."""
    return reports.approx_students_per_problem(clean_log(spark, data_dir), CFG)


def chunk_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the running features process per student, date and hour."""
    log = _log(spark, data_dir)
    return reports.chunk_sizes(log.cleaned, attributes.age_answers(log.survey, CFG), CFG)


def student_step_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student, session and step, hints included."""
    log = cleaning.clean_log(raw_log(spark, data_dir), excluded(spark, data_dir), policy(spark, data_dir), CFG, keep_hints=True)
    return learning.step_rollup(log.cleaned, CFG)


def hint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What students do right after each level of hint on a step."""
    log = cleaning.clean_log(raw_log(spark, data_dir), excluded(spark, data_dir), policy(spark, data_dir), CFG, keep_hints=True)
    return learning.hint_report(log.cleaned, CFG)


def knowledge_tracing(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How likely each student has mastered each step's skill, with the fitted parameters saved to `model_path`."""
    return tracing.trace_knowledge(student_step_rollup(spark, data_dir), model_path or scratch_path(spark, "tracing-model"), CFG)


def learning_curves(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The error rate of each step by opportunity, observed and as fitted, with the fitted parameters saved to `model_path`."""
    return practice.learning_curves(student_step_rollup(spark, data_dir), model_path or scratch_path(spark, "practice-model"), CFG)


def compare_feature_sets(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Cross-validated chances of a correct attempt for the cv students' rows, from the cleaned columns and from the engineered features."""
    log, report_path = _log(spark, data_dir), report_path or scratch_path(spark, "feature-sets")
    return feature_sets.compare_feature_sets(log.cleaned, log.survey, roster(spark, data_dir), report_path, cfg=CFG)


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wrong answers given at each step and how common they are."""
    return learning.error_report(_log(spark, data_dir).cleaned, CFG)


# ---------------------------------------------------------------- quality


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column profiled and labelled empty, constant, sparse or kept."""
    return quality.profile_columns(raw_log(spark, data_dir), CFG.null_tokens)


def find_leaky_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each raw column alone tells about the outcomes of unseen students' attempts."""
    kept = filters.exclude_ids(raw_log(spark, data_dir), C.transaction, excluded(spark, data_dir))
    kept = filters.route_rows(filters.drop_unlabelled(kept, C.outcome, CFG.null_tokens), C.problem, CFG.values.survey_problem)[1]
    kept = filters.drop_hint_requests(kept, C.response_type, CFG.values.hint_request)
    kept = filters.drop_control_events(kept, C.selection, CFG.values.control_selections)
    categories = table(spark, data_dir, "column_policy").select("column_name", "category").distinct()
    return leaks.column_leaks(kept, CFG).join(F.broadcast(categories), "column_name", "left").select(
        "column_name", "category", "log_loss", "base_loss"
    )


def find_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with values the engineering step cannot read, with the reason."""
    return quality.find_invalid_rows(raw_log(spark, data_dir), CFG)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on several log rows and whether the copies are identical."""
    return quality.duplicate_transactions(raw_log(spark, data_dir), C.transaction)


def out_of_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows logged late: earlier than an event the same student logged before them."""
    return quality.out_of_order_rows(raw_log(spark, data_dir), CFG)


def shared_session_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids used by more than one student."""
    return quality.shared_sessions(raw_log(spark, data_dir), CFG)


def shared_session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students grouped by sharing session ids, directly or through others."""
    df = raw_log(spark, data_dir)
    edges = df.select(
        F.when(present(C.student, CFG.null_tokens), F.col(C.student)).alias(C.student),
        F.when(present(C.session, CFG.null_tokens), F.col(C.session)).alias(C.session),
    )
    return graph.connected_groups(edges, C.student, C.session)


# ---------------------------------------------------------------- splits


def _log_students(spark: SparkSession, data_dir: str) -> DataFrame:
    df = raw_log(spark, data_dir)
    return df.where(present(C.student, CFG.null_tokens)).select(C.student).distinct()


def assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student assigned reproducibly to dev, cv or test (about 20/70/10) by a hash of the id."""
    return splits.assign_groups(_log_students(spark, data_dir), C.student).select(C.student, "bucket", "split")


def assign_groups_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits assigned per group of students linked by shared sessions, so groups stay together."""
    groups = shared_session_groups(spark, data_dir)
    out = splits.assign_groups(groups, C.student, source="group_id")
    return out.select(C.student, "group_id", "bucket", "split")


def check_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster problems: students in two splits, repeated entries, unknown and unlisted students."""
    return splits.roster_issues(
        roster(spark, data_dir), raw_log(spark, data_dir).select(C.student), clean_log(spark, data_dir), C.student
    )


def baseline_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the test students."""
    return splits.rows_of_split(clean_log(spark, data_dir), roster(spark, data_dir), C.student, "test")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students, cleaned rows and engineered rows of each split."""
    log = _log(spark, data_dir)
    engineered = engineering.engineer_features(log.cleaned, log.survey, CFG)
    return reports.split_summary(log.cleaned, engineered, roster(spark, data_dir), C.student)


def _split_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five split outputs, over checkpointed cleaned and engineered tables (computed once)."""
    datasets = prepare.build_datasets(
        raw_log(spark, data_dir), excluded(spark, data_dir), roster(spark, data_dir), policy(spark, data_dir), CFG
    )
    return {name: datasets.tables[name] for name, _, _ in splitting.SPLIT_OUTPUTS}


def split_datasets(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the five split datasets (one folder each) and list their rows by output."""
    spark_roster = roster(spark, data_dir)
    splitting.report_split_conflicts(spark_roster, CFG)
    tables = _split_tables(spark, data_dir)
    target = target or scratch_path(spark, "split_datasets")
    for name, df in tables.items():
        publish(df, target, name, export.write_csv)
    parts = [df.select(F.lit(name).alias("output"), C.src_row, C.transaction, C.student) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_split_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write each split dataset as header CSV and read the rows back."""
    tables = _split_tables(spark, data_dir)
    target = target or scratch_path(spark, "split_csv")
    parts = []
    for name, df in tables.items():
        back = export.read_csv(spark, publish(df, target, name, export.write_csv), df.schema)
        parts.append(back.select(F.lit(name).alias("output"), C.src_row, C.transaction))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_cleaned_with_row_id(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned table as CSV with the export row first, and read it back."""
    cleaned = clean_log(spark, data_dir)
    target = target or scratch_path(spark, "data_cleaned")
    export.write_csv_with_row_id(cleaned, target, C.src_row)
    return export.read_csv(spark, target, cleaned.schema)


def write_partitioned_splits(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the engineered table once, partitioned by split, and read each split back by its filter."""
    log = _log(spark, data_dir)
    engineered = engineering.engineer_features(log.cleaned, log.survey, CFG)
    target = target or scratch_path(spark, "engineered_by_split")
    splits.write_partitioned_by_split(engineered, roster(spark, data_dir), C.student, target)
    parts = [
        spark.read.parquet(target).where(F.col("split") == s).select("split", C.src_row, C.transaction, C.student)
        for s in splits.SPLITS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prepare_datasets(spark: SparkSession, data_dir: str, target: str | None = None, resume: bool = False) -> DataFrame:
    """Produce all seven datasets under `target` and return each one's rows and students.

    With `resume`, datasets that an earlier run completed under `target` stay as they are.
    """
    target = target or scratch_path(spark, "datasets")
    return prepare.prepare_datasets(
        spark, raw_log(spark, data_dir), excluded(spark, data_dir), roster(spark, data_dir), target,
        policy(spark, data_dir), CFG, resume,
    )


def prepare_from_csv(spark: SparkSession, export_dir: str, data_dir: str, target: str | None = None) -> DataFrame:
    """From the CSV files of an export and the other tables of `data_dir` to the seven datasets; returns their rows.

    A missing header stops the job before anything is written.
    """
    log = export.read_export_csv(spark, export_dir, export.header_mapping(table(spark, data_dir, "column_policy")), multi_line=True)
    target = target or scratch_path(spark, "datasets")
    prepare.prepare_datasets(spark, log, excluded(spark, data_dir), roster(spark, data_dir), target, policy(spark, data_dir), CFG)
    return written_rows(spark, target)


def written_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all seven datasets under `target` with their main columns."""
    kinds = {C.src_row: "bigint", C.transaction: "string", C.student: "string", C.outcome: "string", "total_duration": "double", "total_pc": "double", "step_order": "string"}
    return prepare.written(spark, target, *kinds).select("output", *[F.col(c).cast(kind).alias(c) for c, kind in kinds.items()])


def erase_students(spark: SparkSession, stored: str, withdrawn: DataFrame, data_dir: str, target: str | None = None) -> DataFrame:
    """Take the withdrawn students out of the seven datasets in `stored`; returns the rows written to `target`.

    `data_dir` holds the roster.
    """
    target = target or scratch_path(spark, "datasets")
    erasure.erase_students(spark, stored, withdrawn, roster(spark, data_dir), target, CFG)
    return written_rows(spark, target)


def infer_export_types(spark: SparkSession, export_dir: str, data_dir: str, target: str | None = None) -> DataFrame:
    """The type of each column of a CSV export, whose rows are written to `target` as Parquet with these types.

    `data_dir` holds the column policy, which names the columns. The report has one row per column.
    """
    mapping = export.header_mapping(table(spark, data_dir, "column_policy"))
    log = export.read_export_csv(spark, export_dir, mapping, bigint_columns=(), multi_line=True)
    report = types.infer_types(log)
    found = report.collect()
    types.with_types(log, {r.column_name: r.data_type for r in found}).write.parquet(target or scratch_path(spark, "typed_export"))
    return spark.createDataFrame(found, report.schema)


def outcome_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on dev students' leak-free engineered rows, save the model, and score every cv row.

    The shares correct count each log row once, so copies of an attempt do not see its
    label. The table is written once, with the columns the model needs, and feeds both training and scoring.
    The cv log loss and ROC AUC are logged.
    """
    checkpoint_dir(spark)
    shares = engineering.earlier_shares(_log(spark, data_dir).cleaned, CFG)
    features = [f for f in (*classifier.CATEGORICAL, *classifier.NUMERIC) if f not in shares.columns]
    engineered = engineer_features_leak_free(spark, data_dir).select(C.src_row, C.transaction, C.student, C.outcome, *features)
    engineered = settled(engineered.join(shares, C.src_row, "left"), "model-rows")
    listed = roster(spark, data_dir)
    dev = splits.rows_of_split(engineered, listed, C.student, "dev")
    cv = splits.rows_of_split(engineered, listed, C.student, "cv")
    scored, _ = classifier.outcome_classifier(dev, cv, model_path or scratch_path(spark, "outcome_model"), CFG)
    return scored
