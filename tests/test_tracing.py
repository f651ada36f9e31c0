"""Knowledge tracing against a sum over all hidden states. The answers are made up for these tests."""

from itertools import product

import numpy as np

from stepwise import jobs
from stepwise.plans.tracing import PRIOR_CASES, START, fit_tracing, knowledge


def paths(answers, known, learn, guess, slip):
    """Every course a student's knowledge may take, with its chance given the answers."""
    found = {}
    for path in product([0, 1], repeat=len(answers)):
        p = known if path[0] else 1 - known
        for now, after in zip(path, path[1:]):
            p *= (1.0 if after else 0.0) if now else (learn if after else 1 - learn)
        for state, right in zip(path, answers):
            p *= ((1 - slip) if right else slip) if state else (guess if right else 1 - guess)
        found[path] = p
    total = sum(found.values())
    return {path: p / total for path, p in found.items()}


def test_knowledge_equals_a_sum_over_all_paths():
    sequences = [(True,), (False,), (False, True, True), (True, False, True, True, False)]
    chances = np.array([START, (0.3, 0.2, 0.4, 0.05), (0.9, 0.01, 0.1, 0.3), START])
    known, learnt = knowledge(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), chances)
    every = [paths(s, *c) for s, c in zip(sequences, chances)]
    assert np.allclose(known, [sum(p for path, p in e.items() if path[i]) for s, e in zip(sequences, every) for i in range(len(s))])
    assert np.allclose(learnt, [sum(p for path, p in e.items() if i and path[i] > path[i - 1]) for s, e in zip(sequences, every) for i in range(len(s))])


def test_fitted_chances_equal_rounds_over_all_paths(spark):
    rows = [(0, [True, False, True], 3), (0, [False], 2), (0, [False, False, True, True], 5), (1, [True], 1)]
    fitted = fit_tracing(spark.createDataFrame(rows, "skill int, answers array<boolean>, students long").repartition(3), 2, rounds=4)
    for skill in (0, 1):
        chances = START
        for _ in range(4):
            cases, true = np.zeros(4), np.zeros(4)
            for answers, students in [(a, n) for s, a, n in rows if s == skill]:
                for path, p in paths(answers, *chances).items():
                    for i, (state, right) in enumerate(zip(path, answers)):
                        which = 3 if state else 2
                        cases[which] += p * students
                        true[which] += p * students * (right != bool(state))
                        if i == 0:
                            cases[0] += p * students
                            true[0] += p * students * state
                        if i + 1 < len(path) and not state:
                            cases[1] += p * students
                            true[1] += p * students * path[i + 1]
            chances = (true + PRIOR_CASES * np.array(START)) / (cases + PRIOR_CASES)
        assert np.allclose(fitted[skill], chances)


def test_every_student_and_skill_is_traced(spark, data_root, tmp_path):
    traced = jobs.knowledge_tracing(spark, f"{data_root}/sf0.001", str(tmp_path / "model")).toPandas()
    steps = jobs.student_step_rollup(spark, f"{data_root}/sf0.001")
    assert traced["opportunities"].sum() == steps.count()
    assert traced[["mastery", "next_correct"]].stack().between(0, 1).all()
    saved = spark.read.parquet(str(tmp_path / "model"))
    assert saved.count() == steps.select("problem_name", "selection").distinct().count()
