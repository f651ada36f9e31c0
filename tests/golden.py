"""A 22-row tutoring log whose engineered results were worked out by hand.

Every row is made up for the tests. Columns the rules do not read are null.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stepwise.config import ColumnPolicy

HEADER = (
    "export_row,transaction_id,anon_student_id,session_id,cf_tutor_event_time,duration_sec,problem_name,"
    "student_response_type,selection,input,outcome"
)
ROWS = """\
1,t01,A,a0,2020-03-01 09:00:09 UTC,1,survey,ATTEMPT,dorminComboBox1,Male,CORRECT
2,t02,A,a0,2020-03-01 09:00:02 UTC,1,survey,ATTEMPT,dorminComboBox1,Female,CORRECT
3,t03,A,a0,2020-03-01 09:00:03 UTC,1,survey,ATTEMPT,dorminTextField1,21,CORRECT
4,t04,A,a0,2020-03-01 09:00:04 UTC,1,survey,ATTEMPT,dorminTextField1,22,
5,t05,A,a1,2020-03-01 10:00:50 UTC,10,articleTutorA,ATTEMPT,dorminComboBox1,a,CORRECT
6,t06,A,a1,2020-03-01 10:00:10 UTC,5,articleTutorA,ATTEMPT,dorminComboBox2,the,INCORRECT
7,t07,A,a1,2020-03-01 10:01:00 UTC,2,articleTutorA,HINT_REQUEST,dorminComboBox2,,HINT
8,t08,A,a1,2020-03-01 10:02:00 UTC,,articleTutorA,,dorminComboBox2,an,CORRECT
9,t09,A,a1,2020-03-01 10:03:00 UTC,2.5,articleTutor-A,ATTEMPT,dorminComboBox10,a,CORRECT
10,t10,A,a1,2020-03-01 10:04:00 UTC,4,articleTutor-A,ATTEMPT,dorminComboBox3,a,INCORRECT
11,t11,A,a1,2020-03-01 10:05:00 UTC,1,articleTutor-A,ATTEMPT,done,,CORRECT
12,t12,A,a2,2020-03-02 08:00:00 UTC,3,articleTutor-B,ATTEMPT,dorminComboBox1,the,CORRECT
13,t13,B,b0,2020-03-01 09:00:00 UTC,1,survey,ATTEMPT,dorminTextField1,30,CORRECT
14,t14,B,b0,2020-03-01 09:00:05 UTC,1,survey,ATTEMPT,dorminTextField1,31,CORRECT
15,t15,B,b1,2020-03-01 11:00:00 UTC,7,articleTutor-B,ATTEMPT,dorminComboBox1,a,INCORRECT
16,t16,B,b1,2020-03-01 11:01:00 UTC,.,articleTutor-B,ATTEMPT,dorminComboBox2,a,CORRECT
17,t17,B,b1,2020-03-01 11:02:00 UTC,1,articleTutor-B,ATTEMPT,dorminButton1,,CORRECT
18,t18,C,c0,2020-03-01 09:00:00 UTC,1,survey,ATTEMPT,dorminTextField1,twenty,CORRECT
19,t19,C,,2020-03-01 12:00:00 UTC,6,articleTutor-B,ATTEMPT,dorminComboBox1,a,INCORRECT
20,t20,C,c1,2020-03-01 12:01:00 UTC,8,articleTutor-B,ATTEMPT,dorminComboBox4,a,CORRECT
21,t21,C,c1,2020-03-01 12:02:00 UTC,9,articleTutor-B,ATTEMPT,dorminComboBox5,a,CORRECT
22,t22,D,d1,2020-03-01 13:00:00 UTC,2,articleTutor-B,ATTEMPT,dorminComboBox1,a,CORRECT
"""
EXCLUDED = ["t16", "t21"]
ROSTER = [("A", "dev"), ("B", "cv"), ("C", "test")]

# transaction: (sex, age, problem_duration, total_duration, problem_pc, total_pc, step_order)
ENGINEERED = [
    ("t05", "Female", 21.0, 10.0, 10.0, 1.0, 1.0, "First"),
    ("t06", "Female", 21.0, 15.0, 15.0, 1 / 2, 1 / 2, "Next"),
    ("t08", "Female", 21.0, None, None, 2 / 3, 2 / 3, "Same"),
    ("t09", "Female", 21.0, 17.5, 17.5, 3 / 4, 3 / 4, "Skip Ahead"),
    ("t10", "Female", 21.0, 21.5, 21.5, 3 / 5, 3 / 5, "Skip Back"),
    ("t12", "Female", 21.0, 3.0, 24.5, 1.0, 4 / 6, "First"),
    ("t15", None, 30.0, 7.0, 7.0, 0.0, 0.0, "First"),
    ("t15", None, 31.0, 14.0, 14.0, 0.0, 0.0, "Same"),
    ("t20", None, None, 8.0, 14.0, 1.0, 1 / 2, "First"),
    ("t22", None, None, 2.0, 2.0, 1.0, 1.0, "First"),
]


def golden_log(spark: SparkSession, extra_rows: list[str] | None = None):
    """The golden log with every policy column (unread ones null), as the parquet log has them."""
    names = HEADER.split(",")
    all_cols = ColumnPolicy.default().columns
    records = []
    for line in ROWS.splitlines() + (extra_rows or []):
        values = line.split(",")
        rec = dict.fromkeys(all_cols)
        for n, v in zip(names, values):
            rec[n] = v
        rec["export_row"] = int(rec["export_row"])
        records.append(tuple(rec[c] for c in all_cols))
    schema = ", ".join(f"{c} {'bigint' if c == 'export_row' else 'string'}" for c in all_cols)
    return spark.createDataFrame(records, schema)


def excluded(spark: SparkSession):
    return spark.createDataFrame([(t,) for t in EXCLUDED], "transaction_id string")


def roster(spark: SparkSession):
    return spark.createDataFrame(ROSTER, "anon_student_id string, split string")
