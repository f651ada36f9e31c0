"""Estimating what each student has mastered, by Bayesian knowledge tracing.

A student either knows a step's skill or not. One who does not know it may learn it after
each opportunity, and nobody forgets. Answers tell which it is only by chance, as students
guess and slip. The four chances of every skill are fitted by expectation maximisation.

Each round is one pass over the distinct answer sequences of each skill, which are far
fewer than the students. Only sums per skill reach the driver; skills belong to the
tutor and do not grow with the log.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.config import DEFAULT_CONFIG, PrepConfig
from stepwise.plans.practice import practice_rows
from stepwise.session import checkpoint_dir, settled, ship_package

CHANCES = ("known", "learn", "guess", "slip")
START = (0.5, 0.1, 0.2, 0.1)
ROUNDS, PRIOR_CASES = 20, 10


def knowledge(right: np.ndarray, first: np.ndarray, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each answer, the chances that the skill was known then and that it was learnt just before, given the whole sequence.

    Sequence i holds the answers `first[i]` to `first[i + 1]` (at least one) and has the row `chances[i]`.
    """
    n = np.diff(first)
    start = np.repeat(first[:-1], n)
    nth = np.arange(len(right)) - start
    known, learn, guess, slip = np.repeat(chances, n, axis=0).T
    if_known = np.append(0, np.cumsum(np.log(np.where(right, 1 - slip, slip))))
    if_not = np.append(0, np.cumsum(np.log(np.where(right, guess, 1 - guess))))
    place, end = np.arange(len(right)), np.repeat(first[1:], n)
    # One case for each answer from which on the skill is known, and one for never.
    before = np.where(nth > 0, np.log(1 - known) + np.maximum(nth - 1, 0) * np.log(1 - learn) + np.log(learn), np.log(known))
    since = before + if_not[place] - if_not[start] + if_known[end] - if_known[place]
    never = np.log(1 - chances[:, 0]) + (n - 1) * np.log(1 - chances[:, 1]) + if_not[first[1:]] - if_not[first[:-1]]
    top = np.maximum(np.maximum.reduceat(since, first[:-1]), never)
    weight = np.exp(since - np.repeat(top, n))
    weight /= np.repeat(np.add.reduceat(weight, first[:-1]) + np.exp(never - top), n)
    sums = np.append(0, np.cumsum(weight))
    return np.clip(sums[1:] - sums[start], 0, 1), np.where(nth > 0, weight, 0)


def _answers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The skills, answers and bounds of a batch's sequences."""
    lists = batch.column("answers")
    first = lists.offsets.to_numpy()
    right = lists.values.to_numpy(zero_copy_only=False).astype(bool)
    return batch.column("skill").to_numpy(), right[first[0] : first[-1]], first - first[0]


def fit_tracing(sequences: DataFrame, n_skills: int, rounds: int = ROUNDS) -> np.ndarray:
    """The four chances of each skill, from rows of `skill`, `answers` and `students` (how many gave them).

    Every chance starts at a usual value, which also counts as much as `PRIOR_CASES` cases in each round.
    """
    chances = np.tile(START, (n_skills, 1))

    def expect(chances: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_skills, 8))
            for batch in batches:
                if not len(batch):
                    continue
                skill, right, first = _answers(batch)
                known, learnt = knowledge(right, first, chances[skill])
                students, n = batch.column("students").to_numpy(), np.diff(first)
                followed = np.ones(len(right), bool)
                followed[first[1:] - 1] = False
                opening = np.zeros(len(right), bool)
                opening[first[:-1]] = True
                cases = (opening, (1 - known) * followed, 1 - known, known)
                true = (known * opening, learnt, (1 - known) * right, known * ~right)
                for i, each in enumerate((*cases, *true)):
                    total[:, i] += np.bincount(np.repeat(skill, n), each * np.repeat(students, n), minlength=n_skills)
            own = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(total[own, i]) for i in range(8))], ["skill", *(f"s{i}" for i in range(8))])

        return run

    schema = ", ".join(["skill long", *(f"s{i} double" for i in range(8))])
    for _ in range(rounds):
        found = sequences.mapInArrow(expect(chances), schema).groupBy("skill").agg(*(F.sum(f"s{i}") for i in range(8))).toPandas().to_numpy()
        if len(found):
            cases, true = found[:, 1:5], found[:, 5:]
            chances = chances.copy()
            chances[found[:, 0].astype(int)] = (true + PRIOR_CASES * np.array(START)) / (cases + PRIOR_CASES)
    return chances


def trace_knowledge(steps: DataFrame, model_path: str, cfg: PrepConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per student and skill: `opportunities`, the chance of `mastery` after the last one, and that the next answer is right.

    `steps` is a step roll-up. The fitted chances of every skill are saved to `model_path`, a new folder.
    """
    c = cfg.cols
    spark = steps.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    rows, skills = practice_rows(settled(steps, "steps"), cfg)
    in_order = F.sort_array(F.collect_list(F.struct("opportunity", (F.col("y") == 1).alias("right"))))
    students = settled(rows.groupBy("student", "skill").agg(in_order["right"].alias("answers")), "answers")
    sequences = settled(students.groupBy("skill", "answers").agg(F.count("*").alias("students")), "sequences")
    chances = fit_tracing(sequences, skills.count())
    fitted = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(chances)], "skill int, " + ", ".join(f"{n} double" for n in CHANCES))
    skills.join(fitted, "skill").select(c.problem, c.selection, *CHANCES).write.parquet(model_path)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            skill, right, first = _answers(batch)
            _, learn, guess, slip = chances[skill].T
            last = knowledge(right, first, chances[skill])[0][first[1:] - 1]
            mastery = last + (1 - last) * learn
            columns = [pa.array(np.diff(first).astype(np.int64)), pa.array(mastery), pa.array(mastery * (1 - slip) + (1 - mastery) * guess)]
            yield pa.RecordBatch.from_arrays([batch.column("student"), batch.column("skill"), *columns], ["student", "skill", "opportunities", "mastery", "next_correct"])

    traced = students.mapInArrow(trace, "student string, skill int, opportunities long, mastery double, next_correct double")
    return traced.join(F.broadcast(skills), "skill").select(
        F.col("student").alias(c.student), c.problem, c.selection, "opportunities", "mastery", "next_correct"
    )
