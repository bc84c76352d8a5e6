"""Edge cases of joins, parsers and simple counts."""

import numpy as np
from pyspark.sql import functions as F

from massmine.functions.vectors import angle
from massmine.operators.blocks import angles
from massmine.operators.centers import traverse


def test_vectors_on_one_ray_have_angle_zero(spark):
    a, b = np.array([[0.1, 0.7, 0.3]]), np.array([[0.3, 2.1, 0.9]])
    assert angles(a, b)[0, 0] == 0.0 and abs(angles(a, -b)[0, 0] - np.pi) < 1e-12
    df = spark.createDataFrame([(a[0].tolist(), b[0].tolist())], "a array<double>, b array<double>")
    assert df.select(angle(F.col("a"), F.col("b")).alias("x")).first().x == 0.0


def test_sum_traversal(spark):
    df = spark.createDataFrame([(i, [float(x)]) for i, x in enumerate([0, 10, 11, -2, 5])], "point_id long, coords array<double>")
    assert [(r.point_id, r.gap) for r in traverse(df, 4, rule="sum").orderBy("step").collect()] == [(0, None), (2, 11.0), (3, 15.0), (1, 23.0)]
