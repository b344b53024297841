"""Row-level error isolation, so that one bad row does not fail its entire Arrow batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from holdfast.schema import FEATURES

# Maps a matrix of model inputs to output columns with one value per input row.
Kernel = Callable[[np.ndarray], list[pa.Array]]


def apply_kernel(
    kernel: Kernel, vectors: pa.Array, result_type: pa.StructType, isolate: bool
) -> pa.Array:
    """Return a struct of the kernel's outputs and `error_text` per vector; null for null vectors.

    With `isolate`, a failing batch is recursively bisected to find the bad rows, so a batch with
    no errors needs only one kernel call. `MemoryError` is not row-specific and always fails the task.
    """

    def apply_batch(inputs: np.ndarray) -> pa.Array:
        try:
            columns = [*kernel(inputs), pa.nulls(len(inputs), pa.string())]
        except Exception as error:
            if not isolate or isinstance(error, MemoryError):
                raise
            error_row = {"error_text": f"{type(error).__name__}: {error}"}
        else:
            return pa.StructArray.from_arrays(
                columns, [field.name for field in result_type]
            ).cast(result_type)
        if len(inputs) > 1:
            return pa.concat_arrays(
                [apply_batch(half) for half in np.array_split(inputs, 2)]
            )
        return pa.array([error_row] * len(inputs), result_type)

    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    valid_inputs = (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    )
    return apply_batch(valid_inputs).take(
        pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    )
