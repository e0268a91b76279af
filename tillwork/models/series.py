"""Power series arithmetic on equal-length arrays of probabilities indexed by step count."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_matrix(series: pa.ListArray) -> np.ndarray:
    return series.flatten().to_numpy().reshape(len(series), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _multiply(first: pa.Array, second: pa.Array) -> pa.Array:
    left = _to_matrix(first)
    right = _to_matrix(second)
    product = np.zeros_like(left)
    width = left.shape[1]
    for step in range(width):
        product[:, step:] += left[:, step, None] * right[:, : width - step]
    return _to_list_array(product)


def _divide(dividend: pa.Array, divisor: pa.Array) -> pa.Array:
    quotient = _to_matrix(dividend).copy()
    divisor_matrix = _to_matrix(divisor)
    width = quotient.shape[1]
    for step in range(width):
        quotient[:, step + 1 :] -= (
            quotient[:, step, None] * divisor_matrix[:, 1 : width - step]
        )
    return _to_list_array(quotient)


def convolve(first: Column | str, second: Column | str) -> Column:
    """Convolve two series to get the probabilities of ``first`` followed by ``second``."""
    return F.arrow_udf(_multiply, "array<double>")(first, second)


def first_passage_probabilities(
    arrival_probs: Column | str, return_probs: Column | str
) -> Column:
    """Compute first-passage probabilities from arrival and return probabilities.

    The return probability at step 0 must be 1.
    """
    return F.arrow_udf(_divide, "array<double>")(arrival_probs, return_probs)


def all_walks(links: pa.Table) -> pa.Table:
    """Compute the ``series`` for walks over any number of edges from the single-edge series.

    Uses dense matrices, so the number of states must be small.
    """
    endpoints = pa.chunked_array(links["origin"].chunks + links["target"].chunks)
    states = endpoints.combine_chunks().dictionary_encode()
    origin, target = np.split(states.indices.to_numpy(), 2)
    edge_probs = _to_matrix(links["series"].combine_chunks())
    transitions, walks = np.zeros(
        (2, edge_probs.shape[1], *[len(states.dictionary)] * 2)
    )
    transitions[:, origin, target] = edge_probs.T
    np.fill_diagonal(walks[0], 1)
    edge_lengths = np.flatnonzero(edge_probs.any(axis=0))
    for step in range(1, len(walks)):
        for edge_length in edge_lengths[edge_lengths <= step]:
            walks[step] += walks[step - edge_length] @ transitions[edge_length]
    origin, target = np.nonzero(walks.any(axis=0))
    names = [states.dictionary.take(indices) for indices in (origin, target)]
    return pa.table(
        [*names, _to_list_array(walks[:, origin, target].T)],
        ["origin", "target", "series"],
    )
