"""All-reduce sums across the tasks of a barrier stage, exchanged as files on shared storage.

Spark's own ``allGather`` would route every term through the driver and takes a second per call.
"""

import math
import operator
import pickle
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark import BarrierTaskContext

from formcast.sources.storage import resolve_arrow_path

# Maximum number of partial sums that any task or caller receives at once.
FAN_IN = 16

_SWEEP_BYTES = 64 * 2**20
_SHORTEST_PAUSE, _LONGEST_PAUSE = 0.0005, 0.1


def sum_terms(rows: Iterable[Sequence]) -> list:
    """Sum the rows element-wise in order, skipping empty rows."""
    return [reduce(operator.add, terms) for terms in zip(*filter(None, rows))]


class AllReduce:
    """One task's all-reduce endpoint. All tasks must make the same sequence of ``total`` calls.

    Terms must be deterministic, since a retried stage may read files from its first attempt.
    """

    def __init__(self, folder: str, rank: int, num_tasks: int):
        self.files, self.folder = resolve_arrow_path(folder)
        self.task, self.tasks = rank, num_tasks
        self.step = 0
        self.posted = []
        self.unswept_bytes = 0

    def total(self, local_terms: Mapping[int, Sequence], num_parts: int) -> list:
        """Sum the terms of all parts by tree reduction. Parts are assigned to tasks round-robin."""
        max_local_parts = math.ceil(num_parts / self.tasks)
        self._post(local_terms)
        while num_parts > FAN_IN:
            num_groups = math.ceil(num_parts / FAN_IN)
            local_terms = {
                group: self._sum(
                    local_terms, range(num_parts)[group * FAN_IN :][:FAN_IN]
                )
                for group in range(self.task, num_groups, self.tasks)
            }
            num_parts = num_groups
            self._post(local_terms)
        terms = self._sum(local_terms, range(num_parts))
        self.unswept_bytes += max_local_parts * sum(
            getattr(term, "nbytes", 0) for term in terms
        )
        if self.tasks > 1 and self.unswept_bytes > _SWEEP_BYTES:
            self._sweep()
        return terms

    def _post(self, local_terms: Mapping[int, Sequence]) -> None:
        self.step += 1
        for part, terms in local_terms.items() if self.tasks > 1 else ():
            staging_path = f"{self.folder}/.staged-{uuid.uuid4().hex}"
            with self.files.open_output_stream(staging_path) as stream:
                pickle.dump(terms, stream, pickle.HIGHEST_PROTOCOL)
            self.files.move(staging_path, self._file(part))
            self.posted.append(self._file(part))

    def _sum(self, local_terms: Mapping[int, Sequence], parts: range) -> list:
        return sum_terms(
            local_terms[part] if part in local_terms else self._awaited(part)
            for part in parts
        )

    def _awaited(self, part: int) -> Sequence:
        """Poll with exponential backoff until the part's file exists, then load it.

        No timeout is needed, because Spark aborts all tasks of a barrier stage if one fails.
        """
        delay = _SHORTEST_PAUSE
        while True:
            try:
                with self.files.open_input_file(self._file(part)) as stream:
                    return pickle.loads(stream.read_buffer())
            except FileNotFoundError:
                time.sleep(delay)
                delay = min(1.05 * delay, _LONGEST_PAUSE)

    def _sweep(self) -> None:
        """Delete the files that this task wrote, once all tasks have read them."""
        BarrierTaskContext.get().barrier()
        for path in self.posted:
            self.files.delete_file(path)
        self.posted, self.unswept_bytes = [], 0

    def _file(self, part: int) -> str:
        return f"{self.folder}/{self.step}-{part}"
