"""Examples that score toxicity are shared within a process."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from starweave.llm import toxicity


class Noted(toxicity.Examples):
    """Examples that note in which process they are loaded."""

    def __setstate__(self, state):
        self.__dict__.update(state)
        with open(self.notes, "a") as notes:
            notes.write(f"{os.getpid()}\n")


def test_a_process_loads_the_examples_once(spark, scratch):
    examples = Noted({}, *[np.empty(0)] * 4, 1, 0.25)
    examples.notes = f"{scratch}/loads"
    rows = spark.range(0, 64, 1, 16).select(toxicity.score(F.col("id").cast("string"), examples).alias("s"))
    assert rows.where("s.score = 0.25").count() == 64
    loads = open(examples.notes).read().split()
    assert len(loads) == len(set(loads))
