"""Column roles, value lists and drop policy of a tutoring-system transaction export.

Every operator in the library takes column names and values as arguments. The
defaults below describe the export this library was written for: a log with one
row per student-tutor transaction, a survey embedded among the attempts, and a
hand-kept list of broken transactions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Texts that an export writes for a missing value (the pandas CSV reader's
# default NA tokens). They are read as null everywhere.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Drop categories of the column policy, in the order cleaning applies them.
DROP_CATEGORIES: tuple[str, ...] = ("empty", "constant", "uninformative", "sparse", "leakage")
# Columns used to filter hint requests, dropped right after that filter.
HINT_DETAIL = "hint_detail"
KEEP_CATEGORIES: tuple[str, ...] = ("used", "pass_through")


@dataclass(frozen=True)
class LogColumns:
    """Names of the columns each step reads, in the raw log and after renaming."""

    transaction: str = "transaction_id"
    export_row: str = "export_row"
    student: str = "anon_student_id"
    session: str = "session_id"
    event_time: str = "cf_tutor_event_time"
    duration: str = "duration_sec"
    problem: str = "problem_name"
    response_type: str = "student_response_type"
    help_level: str = "help_level"
    selection: str = "selection"
    input: str = "input"
    outcome: str = "outcome"
    # Names the cleaned table gives to the row number, duration and event time.
    src_row: str = "src_row"
    step_duration: str = "step_duration"
    time: str = "time"
    # The log's own `time` column is dropped before the event time takes its name.


@dataclass(frozen=True)
class LogValues:
    """Values the cleaning and engineering rules compare against (exact text)."""

    survey_problem: str = "survey"
    hint_request: str = "HINT_REQUEST"
    # Selections that are button presses rather than graded steps.
    control_selections: tuple[str, ...] = ("dorminButton1", "done")
    # Old problem names and the names they are merged into.
    problem_recodes: tuple[tuple[str, str], ...] = (("articleTutorA", "articleTutor-A"),)
    sex_question: str = "dorminComboBox1"
    age_question: str = "dorminTextField1"
    correct: str = "CORRECT"
    incorrect: str = "INCORRECT"
    hint: str = "HINT"
    # The step number is the integer after the first occurrence of this marker.
    step_marker: str = "Box"


# The export's column policy: which raw columns cleaning drops, and why.
# Names are the snake_case column names of the parquet log.
DEFAULT_POLICY: dict[str, tuple[str, ...]] = {
    "empty": (
        "student_response_subtype", "tutor_response_subtype", "feedback_classification",
        "kc_category_default", "kc_category_tutored_only", "kc_category_tutored_only_description",
        "kc_category_skill_tutoronly", "kc_category_produce_explain_tutoronly",
        "kc_category_answer_tutoronly", "kc_category_single_kc", "kc_category_unique_step",
        "class_name", "unnamed_51", "unnamed_52",
    ),
    "constant": ("sample_name", "time_zone", "level_section", "kc_single_kc", "school"),
    "uninformative": (
        "export_row", "step_name", "kc_produce_explain_tutoronly", "problem_start_time", "time",
        "cf_tool_event_time", "action_1", "input_1", "kc_tutored_only", "total_num_hints",
        "kc_unique_step",
    ),
    "sparse": ("kc_tutored_only_description", "kc_skill_tutoronly", "kc_answer_tutoronly"),
    "leakage": ("tutor_response_type", "is_last_attempt", "selection_1", "action", "feedback_text"),
    "hint_detail": ("student_response_type", "help_level"),
    "used": (
        "transaction_id", "anon_student_id", "session_id", "duration_sec", "problem_name",
        "outcome", "selection", "input", "cf_tutor_event_time",
    ),
    "pass_through": ("level_unit", "problem_view", "attempt_at_step", "condition_name"),
}


@dataclass(frozen=True)
class ColumnPolicy:
    """Category of every raw column, in export order.

    `entries` holds `(column_name, category)` pairs. A column listed twice counts
    once. The policy is metadata (one row per column), so it is small by nature.
    """

    entries: tuple[tuple[str, str], ...]

    @staticmethod
    def default(order: list[str] | None = None) -> ColumnPolicy:
        pairs = [(c, cat) for cat, cols in DEFAULT_POLICY.items() for c in cols]
        if order is not None:
            rank = {c: i for i, c in enumerate(order)}
            pairs.sort(key=lambda p: rank.get(p[0], len(rank)))
        return ColumnPolicy(tuple(pairs))

    @staticmethod
    def from_rows(rows: list[tuple[str, str, int]]) -> ColumnPolicy:
        """Build from `(column_name, category, position)` rows, ordered by position."""
        seen: dict[str, tuple[int, str]] = {}
        for name, category, position in rows:
            if name not in seen:
                seen[name] = (position, category)
        ordered = sorted(seen.items(), key=lambda kv: (kv[1][0], kv[0]))
        return ColumnPolicy(tuple((name, cat) for name, (_, cat) in ordered))

    @property
    def columns(self) -> list[str]:
        out: list[str] = []
        for name, _ in self.entries:
            if name not in out:
                out.append(name)
        return out

    def of(self, *categories: str) -> list[str]:
        out: list[str] = []
        for name, cat in self.entries:
            if cat in categories and name not in out:
                out.append(name)
        return out


@dataclass(frozen=True)
class PrepConfig:
    """Everything the cleaning, engineering and splitting steps need to know."""

    cols: LogColumns = field(default_factory=LogColumns)
    values: LogValues = field(default_factory=LogValues)
    null_tokens: tuple[str, ...] = NULL_TOKENS
    # Scale of the exact decimal used to sum durations before they become doubles.
    duration_scale: int = 15
    # "error" stops the job on unreadable kept values; "null" turns them into nulls.
    on_invalid: str = "error"


DEFAULT_CONFIG = PrepConfig()
