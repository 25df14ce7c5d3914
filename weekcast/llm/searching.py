"""Parts that the searches share: queries in slices of bounded size, and the best candidates of many queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOBODY = np.iinfo(np.int64).max


def slices(df: DataFrame, size: Column, limit: int, by: Column) -> Iterator[DataFrame]:
    """All rows of ``df`` in slices of about ``limit`` bytes, cut by the hash of ``by``; none for an empty table."""
    total = df.agg(F.sum(F.coalesce(size, F.lit(0)).cast("long") + 1)).first()[0] or 0
    n = -(-total // limit)
    for i in range(n):
        yield df.where(F.pmod(F.xxhash64(by), F.lit(n)) == i)


class Best:
    """The ``k`` highest scores of every query; equal scores go to the smaller id, and ``ref`` rides along."""

    def __init__(self, n_queries: int, k: int):
        self.score = np.full((n_queries, k), -NOBODY)
        self.id = np.full((n_queries, k), NOBODY)
        self.ref = np.full((n_queries, k), -1)

    def admits(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether each candidate would enter its query's best."""
        least, last = self.score[queries, -1], self.id[queries, -1]
        return (scores > least) | ((scores == least) & (ids < last))

    def add(self, query: np.ndarray, score: np.ndarray, id: np.ndarray, ref: np.ndarray) -> None:
        """Take in candidates, given one by one as parallel arrays."""
        if not len(query):
            return
        k = self.score.shape[1]
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        id = np.concatenate([id, self.id[touched].ravel()])
        ref = np.concatenate([ref, self.ref[touched].ravel()])
        order = np.lexsort((id, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, rank = order[rank < k], rank[rank < k]
        for kept, new in ((self.score, score), (self.id, id), (self.ref, ref)):
            kept[query[order], rank] = new[order]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(query, score, id, ref) of everything kept."""
        query, place = np.nonzero(self.id != NOBODY)
        return query, self.score[query, place], self.id[query, place], self.ref[query, place]
