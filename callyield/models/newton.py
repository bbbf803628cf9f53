"""Newton's method for ridge logistic regression, on a table of pattern counts.

Multiple models, such as cross-validation folds, are fitted together in five or six passes,
whereas ``pyspark.ml`` would need dozens per model. Each task returns only its summed losses,
gradients and Hessians, whose size per model depends only on the number of feature values.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-11
MAX_PASSES = 100
MAX_PARTIAL_SUMS = 16

# Design matrix rows that a task processes at a time, sized to fit in the CPU cache.
ROWS_PER_BLOCK = 1_000


class NewtonSearch:
    """Newton solver for a single model.

    ``point`` holds the coefficients, indexed by feature code with the intercept at 0. Only the
    intercept and the coefficients in ``codes`` are fitted; the rest stay 0. ``size`` is the
    record count and ``won`` is the positive count. If the data has a single class, the solver
    is done immediately and ``loss`` stays ``None``.
    """

    def __init__(
        self,
        n_coefficients: int,
        codes: Iterable[int],
        size: int,
        won: int,
        l2_penalty: float,
    ):
        self.done = won in (0, size)
        self.size = size
        self.free = np.array([0, *codes])
        self.ridge = np.where(self.free == 0, 0.0, l2_penalty)
        self.point = np.zeros(n_coefficients)
        self.point[0] = math.log((won + 0.5) / (size - won + 0.5))
        self.loss: float | None = None
        self._best_point = self.point

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step using the sums at ``point``, or halve the last step if it overshot."""
        coefficients = self.point[self.free]
        objective = float(loss / self.size + self.ridge @ coefficients**2)
        if self.loss is not None and objective > self.loss:
            self.point = (self.point + self._best_point) / 2
            return
        objective_gradient = (
            gradient[self.free] / self.size + 2 * self.ridge * coefficients
        )
        objective_hessian = hessian[np.ix_(self.free, self.free)] / self.size + np.diag(
            2 * self.ridge
        )
        step = np.linalg.solve(objective_hessian, objective_gradient)
        expected_decrease = float(objective_gradient @ step) / 2
        self.done = expected_decrease < TOLERANCE * objective
        self._best_point, self.loss = self.point, objective - (
            expected_decrease if self.done else 0
        )
        self.point = self.point.copy()
        self.point[self.free] -= step


def run_until_converged(
    solvers: Mapping[str, NewtonSearch], patterns_df: DataFrame, fields: Sequence[str]
) -> None:
    """Run all solvers to convergence. Each is keyed by the column that flags its training rows."""
    use_tree_reduce = patterns_df.rdd.getNumPartitions() > MAX_PARTIAL_SUMS
    for _ in range(MAX_PASSES):
        coefficients_by_flag = {
            flag: solver.point for flag, solver in solvers.items() if not solver.done
        }
        if not coefficients_by_flag:
            return
        all_sums = _compute_loss_and_derivatives(
            patterns_df, fields, coefficients_by_flag, use_tree_reduce
        )
        for flag, sums in zip(coefficients_by_flag, all_sums, strict=True):
            solvers[flag].advance(loss=sums[0, 0], gradient=sums[1], hessian=sums[2:])
    raise ArithmeticError(f"the fit did not converge in {MAX_PASSES} passes")


def _compute_loss_and_derivatives(
    patterns_df: DataFrame,
    fields: Sequence[str],
    coefficients_by_flag: Mapping[str, np.ndarray],
    use_tree_reduce: bool,
) -> np.ndarray:
    """Return one matrix per model: summed loss at [0, 0], gradient in row 1, Hessian from row 2.

    Tasks run nested functions, which are pickled by value, so executors do not need this package.
    """
    n_coefficients = len(next(iter(coefficients_by_flag.values())))
    init_sums = partial(
        np.zeros, (len(coefficients_by_flag), n_coefficients + 2, n_coefficients)
    )

    def to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    def decode_and_sum(blobs: Iterable[bytes]) -> np.ndarray:
        sums = init_sums()
        for blob in blobs:
            sums += np.frombuffer(blob).reshape(sums.shape)
        return sums

    def accumulate_block(sums: np.ndarray, block: pa.RecordBatch) -> None:
        design_matrix = np.zeros((block.num_rows, n_coefficients))
        design_matrix[:, 0] = 1
        for name in fields:
            design_matrix[np.arange(block.num_rows), block[name].to_numpy()] = 1
        for model_sums, (flag, coefficients) in zip(
            sums, coefficients_by_flag.items(), strict=True
        ):
            mask = block[flag].to_numpy(zero_copy_only=False)
            total, positives = (
                mask * block[name].to_numpy() for name in ("total", "yes_count")
            )
            log_odds = design_matrix @ coefficients
            pos_loss = np.logaddexp(0, -log_odds)
            neg_loss = np.logaddexp(0, log_odds)
            weighted_design = (
                design_matrix * np.sqrt(total * np.exp(-pos_loss - neg_loss))[:, None]
            )
            model_sums[0, 0] += positives @ pos_loss + (total - positives) @ neg_loss
            model_sums[1] += (total * np.exp(-pos_loss) - positives) @ design_matrix
            model_sums[2:] += weighted_design.T @ weighted_design

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = init_sums()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                accumulate_block(sums, batch.slice(start, ROWS_PER_BLOCK))
        yield to_record_batch(sums)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(
            decode_and_sum(blob.as_py() for batch in batches for blob in batch["sums"])
        )

    sums_df = patterns_df.mapInArrow(aggregate_partition, "sums binary")
    if use_tree_reduce:
        sums_df = sums_df.repartition(MAX_PARTIAL_SUMS).mapInArrow(
            merge_partial_sums, "sums binary"
        )
    return decode_and_sum(row.sums for row in sums_df.collect())
