"""Runs of repeated words in texts, found as words are appended: dyadic blocks catch squares, and squares merge into runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.common import map_texts

# Shortest run worth reporting, in words, and how often its period has to fit in it.
SHORTEST_RUN = 24
FEWEST_PERIODS = 3
# Size of the smallest blocks, as a power of two: SHORTEST_RUN holds one of them and its copy at any period below it.
BASE_LEVEL = 3
# Words appended at once.
WORDS_AT_ONCE = 1 << 16


class SquareCatchers:
    """Repetitions in a growing sequence of words.

    For each power of two b, the words are cut into blocks of b. Once a block
    is complete, its catcher waits for the same b words to end b to 2b - 1
    words later, so each appended word advances one suffix comparison per block
    size. A suffix that equals the block may be half of a square: two equal
    stretches in a row. Comparing on to both sides tells how far words one
    period apart stay equal, which merges all squares of that period into one
    run. Any run that holds its period q three times has a complete block of
    at most q words near its start whose copy q words later lies within the run.

    ``names[k][e]`` is a 64-bit name of the 2**k words before position e; equal
    stretches have equal names. So memory is 8 bytes per word and level.
    """

    def __init__(self):
        self.names = [np.zeros(1, np.uint64)]
        # End of every repetition known so far, by start and period.
        self.found: dict[tuple[int, int], int] = {}

    def append(self, words: np.ndarray) -> None:
        """Take in further ``words``, as 64-bit hashes."""
        old, size = len(self.names[0]) - 1, len(self.names[0]) - 1 + len(words)
        self.names[0] = np.concatenate([self.names[0], words.astype(np.uint64)])
        level = 1
        while 1 << level <= size:
            self._name(level, old, size)
            level += 1
        grown = [(start, period) for (start, period), end in self.found.items() if end == old]
        if grown:
            ends = self._compare_on(np.full(len(grown), old), np.array([period for _, period in grown]), 1)
            self.found.update(zip(grown, ends.tolist()))
        for level in range(BASE_LEVEL, len(self.names)):
            self._merge(level, *self._caught(level, old, size))

    def _name(self, level: int, old: int, size: int) -> None:
        """Name the stretches of 2**level words that end after ``old``, from the names of their halves."""
        half = 1 << (level - 1)
        if level == len(self.names):
            self.names.append(np.zeros(old + 1, np.uint64))
        halves, first = self.names[level - 1], max(old + 1, 2 * half)
        left, right = halves[first - half : size + 1 - half], halves[first : size + 1]
        named = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        named ^= named >> np.uint64(32)
        self.names[level] = np.concatenate([self.names[level], np.zeros(first - old - 1, np.uint64), named])

    def _caught(self, level: int, old: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions after ``old`` whose suffix of 2**level words equals the block its catcher holds, and their distance from it."""
        block, names = 1 << level, self.names[level]
        ends = np.arange(max(old + 1, block if level == BASE_LEVEL else 2 * block), size + 1)
        complete = ends & -block
        held = complete - block
        back = (held >= block) & (names[ends] == names[held])
        caught, distance = ends[back], (ends - held)[back]
        if level == BASE_LEVEL:
            # The smallest blocks also catch the periods shorter than themselves.
            near = (complete < ends) & (names[ends] == names[complete])
            caught, distance = np.concatenate([caught, ends[near]]), np.concatenate([distance, (ends - complete)[near]])
        return caught, distance

    def _merge(self, level: int, ends: np.ndarray, periods: np.ndarray) -> None:
        """Record the repetitions behind suffixes of 2**level words that equal those ``periods`` words earlier."""
        block = 1 << level
        known = np.array([(start, end) for (start, period), end in self.found.items() if period <= block], np.int64).reshape(-1, 2)
        if len(ends) and len(known):
            # Within a repetition of a shorter period, equal words that far apart are no news.
            reach = np.zeros(len(self.names[0]), np.int64)
            np.maximum.at(reach, known[:, 0], known[:, 1])
            news = np.maximum.accumulate(reach)[ends - periods - block] < ends
            ends, periods = ends[news], periods[news]
        if not len(ends):
            return
        last = self._compare_on(ends, periods, 1)
        first = self._compare_on(ends, periods, -1) - periods
        # What reaches the last word may still become a square.
        square = (last - first >= 2 * periods) | (last == len(self.names[0]) - 1)
        self.found.update(zip(zip(first[square].tolist(), periods[square].tolist()), last[square].tolist()))

    def _compare_on(self, at: np.ndarray, periods: np.ndarray, step: int) -> np.ndarray:
        """How far words stay equal to those ``periods`` earlier, from each position ``at`` on (``step`` 1) or back (-1)."""
        at = at.copy()
        for level in reversed(range(len(self.names))):
            block, names = 1 << level, self.names[level]
            moving = np.arange(len(at))
            while len(moving):
                tip = at[moving] + (block if step > 0 else 0)
                inside = (tip < len(names)) & (tip - periods[moving] >= block)
                moving, tip = moving[inside], tip[inside]
                moving = moving[names[tip] == names[tip - periods[moving]]]
                at[moving] += step * block
        return at

    def runs(self, shortest: int = SHORTEST_RUN, periods: int = FEWEST_PERIODS) -> list[tuple[int, int, int]]:
        """``(start, length, smallest period)`` of the maximal runs of enough words and periods, by start, then period.

        All runs are found that have at least SHORTEST_RUN words and FEWEST_PERIODS periods.
        """
        smallest: dict[tuple[int, int], int] = {}
        for (start, period), end in self.found.items():
            if end - start >= max(shortest, periods * period):
                smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted(((start, end - start, period) for (start, end), period in smallest.items()), key=lambda run: (run[0], run[2]))


def repeated_stretches(text: str) -> tuple[list[tuple[int, int, int]], str]:
    """The runs among the words of ``text``, and its words joined by spaces without those that only repeat a run's first period."""
    words = text.encode().split()
    catchers = SquareCatchers()
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = words[at : at + WORDS_AT_ONCE]
        catchers.append(np.fromiter(map(hash, part), np.int64, len(part)).view(np.uint64))
    runs = catchers.runs()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, dropped in zip(words, np.cumsum(change[:-1])) if not dropped]
    return runs, b" ".join(words).decode()


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` for every row of ``docs``, repeated rows and null ids included.

    A run is a stretch of words that repeats with a smallest period q, is at
    least SHORTEST_RUN words and FEWEST_PERIODS times q long and cannot be
    extended. ``runs`` lists start (in words, from 0), length and period, by
    start, then period; ``collapsed`` is the text with only the first period
    of each run. Words are what ASCII white space separates. Null, empty and
    blank texts have no runs and collapse to the empty string; an empty table
    gives an empty result. Other columns are ignored.
    """

    def of_texts(texts: list[str]):
        found = [repeated_stretches(t) for t in texts]
        parts = [pa.array([[run[i] for run in runs] for runs, _ in found], pa.list_(pa.int64())) for i in range(3)]
        return [*parts, [collapsed for _, collapsed in found]]

    found = map_texts(docs, id_col, text_col, of_texts, "start array<bigint>, length array<bigint>, period array<bigint>, collapsed string")
    return found.select("id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the number of its runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    Ties for the most repeated run go to the smallest start, then period; a document without runs has nulls there.
    """
    found = find_runs(docs, id_col, text_col)
    most = F.reduce(
        "runs", F.get("runs", F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    return found.select("id", "runs", "collapsed", most.alias("most")).select(
        F.col("id").alias(id_col),
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
