"""How errors on each step fall with practice, observed and as a fitted model explains them.

The chance that a student's first attempt at a step is right depends on the student's
ability, the step's ease and how much is learnt each time: 1 / (1 + exp(-(a + b + c*x)))
with one `a` per student, one `b` and `c` per step and x the logarithm of the
opportunity. Students grow with the log, so their parameters stay in a table and never
pass through one process. Steps belong to the tutor and do not grow with the log; the
equations for their parameters are summed up by Spark and solved on the driver, in twice
as many unknowns as there are steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.session import checkpoint_dir, scratch_path, settled, ship_package

MOST_ROUNDS = 50
_BLOCK = 64


@dataclass(frozen=True)
class PracticeModel:
    """Fitted parameters: `students` has `ability`; `skills` has `ease` and `learning`."""

    students: DataFrame
    skills: DataFrame

    def save(self, path: str) -> None:
        self.students.write.parquet(f"{path}/students")
        self.skills.write.parquet(f"{path}/skills")


def practice_rows(steps: DataFrame, cfg: PrepConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """The rows to fit (`student`, `skill`, `x`, `y`, `opportunity`) and the skills by number.

    `steps` is a step roll-up. A skill is a problem and selection; a missing problem counts as one.
    """
    c = cfg.cols
    spark = steps.sparkSession
    names = sorted((tuple(r) for r in steps.select(c.problem, c.selection).distinct().collect()), key=lambda r: (r[0] is None, r))
    skills = spark.createDataFrame([(i, *r) for i, r in enumerate(names)], f"skill int, {c.problem} string, {c.selection} string").coalesce(1)
    s = skills.alias("s")
    same = F.col(f"l.{c.problem}").eqNullSafe(F.col(f"s.{c.problem}")) & (F.col(f"l.{c.selection}") == F.col(f"s.{c.selection}"))
    right = F.coalesce(F.col("first_attempt") == cfg.values.correct, F.lit(False))
    rows = steps.alias("l").join(F.broadcast(s), same).select(
        F.col(c.student).alias("student"), "skill", F.log("opportunity").alias("x"), right.cast("double").alias("y"), "opportunity"
    )
    return rows, skills


def _chance(rows: DataFrame, abilities: DataFrame, skills: np.ndarray) -> DataFrame:
    """The rows with the student's `ability`, the logit `odds` and the fitted chance `p`.

    `abilities` has a row per student and skill, so the join deals out a student with very many rows by skill.
    """
    known = rows.sparkSession.createDataFrame([(i, *map(float, r)) for i, r in enumerate(skills)], "skill int, ease double, learning double")
    odds = F.col("ability") + F.col("ease") + F.col("learning") * F.col("x")
    joined = rows.join(abilities, ["student", "skill"]).join(F.broadcast(known), "skill")
    return joined.withColumn("odds", odds).withColumn("p", 1 / (1 + F.exp(-odds)))


_CELL = ("skill", "r", "rx", "w", "wx", "wxx")


def _per_student(chances: DataFrame) -> DataFrame:
    """One row per student: `ability`, `fit` (log-likelihood) and a cell with the sums of each of their skills."""
    x, rest, w = F.col("x"), F.col("y") - F.col("p"), F.col("p") * (1 - F.col("p"))
    sums = {"r": rest, "rx": rest * x, "w": w, "wx": w * x, "wxx": w * x * x}
    fit = F.col("y") * F.col("odds") - F.greatest("odds", F.lit(0.0)) - F.log1p(F.exp(-F.abs("odds")))
    cells = chances.groupBy("student", "skill").agg(
        F.first("ability").alias("ability"), F.sum(fit).alias("fit"), *(F.sum(e).alias(name) for name, e in sums.items())
    )
    return cells.groupBy("student").agg(F.first("ability").alias("ability"), F.sum("fit").alias("fit"), F.collect_list(F.struct(*_CELL)).alias("cells"))


def _cells(batch: pa.RecordBatch) -> Iterator[tuple[float, tuple[np.ndarray, ...]]]:
    """Each student's ability, and the skills and sums of their cells."""
    lists = batch.column("cells")
    columns = [lists.values.field(i).to_numpy() for i in range(len(_CELL))]
    ends = lists.offsets.to_numpy()
    for ability, start, end in zip(batch.column("ability").to_pylist(), ends[:-1], ends[1:], strict=True):
        yield ability, tuple(c[start:end] for c in columns)


def _equations(per_student: DataFrame, n_skills: int) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Curvature and slope in the skills' parameters, the log-likelihood with the students' share of the penalty, and their largest slope.

    What each student's ability does in return for a change in the skills is taken into account.
    """
    n = 2 * n_skills

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, largest = np.zeros((n + 1, n + 2)), 0.0  # the last row holds the value, the last two columns slopes
        for batch in batches:
            total[n, 0] += np.sum(batch.column("fit").to_numpy())
            for ability, (skill, r, rx, w, wx, wxx) in _cells(batch):
                e, x = 2 * skill, 2 * skill + 1
                g, d = r.sum() - ability, w.sum() + 1
                place, pull = np.concatenate([e, x]), np.concatenate([w, wx])
                total[np.ix_(place, place)] -= np.outer(pull, pull / d)
                total[e, e] += w
                total[e, x] += wx
                total[x, e] += wx
                total[x, x] += wxx
                total[place, n] += np.concatenate([r, rx]) - pull * (g / d)
                total[place, n + 1] += np.concatenate([r, rx])
                total[n, 0] -= ability**2 / 2
                largest = max(largest, abs(g))
        for i in range(0, n + 1, _BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [i // _BLOCK], "sums": [total[i : i + _BLOCK].tobytes()], "slope": [largest]})

    def together(blocks: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(b) for b in blocks["sums"].to_pylist()], axis=0)
        return pa.table({"block": blocks["block"][:1], "sums": [total.tobytes()], "slope": [max(blocks["slope"].to_pylist())]})

    schema = "block long, sums binary, slope double"
    found = sorted(per_student.mapInArrow(add_up, schema).groupBy("block").applyInArrow(together, schema).collect())
    total = np.frombuffer(b"".join(r.sums for r in found)).reshape(-1, n + 2) if found else np.zeros((n + 1, n + 2))
    return total[:n, :n], total[:n, n:], float(total[n, 0]), max((r.slope for r in found), default=0.0)


def _moved(per_student: DataFrame, step: np.ndarray, share: float) -> DataFrame:
    """`student`, `skill` and new `ability`, after the skills moved by `share` of `step`."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ability = [a + share * (r.sum() - a - w @ step[skill, 0] - wx @ step[skill, 1]) / (w.sum() + 1) for a, (skill, r, _, w, wx, _) in _cells(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("student"), pa.array(ability, pa.float64()), batch.column("cells")], ["student", "ability", "cells"])

    student, cells = (per_student.schema[name].dataType.simpleString() for name in ("student", "cells"))
    moved = per_student.select("student", "ability", "cells").mapInArrow(move, f"student {student}, ability double, cells {cells}")
    return moved.select("student", F.explode("cells.skill").alias("skill"), "ability")


def fit_practice(rows: DataFrame, n_skills: int, tolerance: float = 1e-8) -> tuple[DataFrame, np.ndarray]:
    """The abilities (by `student` and `skill`, where they are equal) and the skills' ease and learning that fit `rows` best.

    They maximise the log-likelihood minus half the sum of their squares, which has one
    solution; it is found when no slope is above `tolerance`. Newton's method gets there in
    a few rounds, each a pass over the rows.
    """
    spark = rows.sparkSession
    abilities = rows.select("student", "skill").distinct().withColumn("ability", F.lit(0.0))
    skills, best, state, step, share = np.zeros((n_skills, 2)), -np.inf, None, None, 1.0
    for _ in range(MOST_ROUNDS):
        path = scratch_path(spark, "practice-round")
        _per_student(_chance(rows, abilities, skills)).write.parquet(path)
        reached = spark.read.parquet(path)
        curve, slopes, value, largest = _equations(reached, n_skills)
        value -= (skills**2).sum() / 2
        if max(largest, np.abs(slopes[:, 1] - skills.reshape(-1)).max(initial=0)) < tolerance:
            return abilities, skills
        if value < best - 1e-9 * abs(best):
            share /= 2  # the last step went too far
        else:
            best, state, share, start = value, reached, 1.0, skills
            step = np.linalg.solve(curve + np.eye(2 * n_skills), slopes[:, 0] - skills.reshape(-1)).reshape(-1, 2)
        abilities, skills = _moved(state, step, share), start + share * step
    raise RuntimeError(f"no solution after {MOST_ROUNDS} rounds")


def learning_curves(steps: DataFrame, model_path: str, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per step and opportunity: how many students had it, the share that erred, and the share that the fitted model expects.

    `steps` is a step roll-up. The fitted parameters are saved to `model_path`, a new folder.
    """
    c = cfg.cols
    checkpoint_dir(steps.sparkSession)
    ship_package(steps.sparkSession)
    steps = settled(steps.select(c.student, c.problem, c.selection, "first_attempt", "opportunity"), "steps")
    rows, skills = practice_rows(steps, cfg)
    # Each round of the fit moves the students' ids, so they are numbered.
    students = settled(rows.select(F.col("student").alias("name")).distinct().withColumn("number", F.monotonically_increasing_id()), "students")
    rows = rows.join(students, F.col("student") == F.col("name")).select(F.col("number").alias("student"), "skill", "x", "y", "opportunity")
    rows = settled(rows, "practice-rows")
    abilities, fitted = fit_practice(rows, skills.count())
    values = steps.sparkSession.createDataFrame([(i, *map(float, r)) for i, r in enumerate(fitted)], "skill int, ease double, learning double")
    PracticeModel(
        abilities.groupBy("student").agg(F.first("ability").alias("ability")).join(students, F.col("student") == F.col("number")).select(F.col("name").alias(c.student), "ability"),
        skills.join(values, "skill").select(c.problem, c.selection, "ease", "learning")
    ).save(model_path)
    curves = _chance(rows, abilities, fitted).groupBy("skill", "opportunity").agg(
        F.count("*").alias("students"), F.avg(1 - F.col("y")).alias("error_rate"), F.avg(1 - F.col("p")).alias("fitted_error")
    )
    return curves.join(F.broadcast(skills), "skill").select(c.problem, c.selection, "opportunity", "students", "error_rate", "fitted_error")
