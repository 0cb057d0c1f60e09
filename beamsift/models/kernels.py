"""Executor-side kernels that compute histograms, margins and gradients on blocks of training rows.

A block is a dict of arrays, with ``x`` of shape (n_features, n_rows). Like ``operators.kernels``,
this module is pickled by value, so the executors do not need the package installed.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED = "id long, x binary, label binary, weight binary"

# Dtype of unbinned features and the network's matrix products. Sums over blocks always use float64.
PRECISION = np.float32

# Feature bytes at which a block is flushed, and rows per matrix product. Both fit the CPU cache.
_BLOCK_BYTES = 2**20
_PRODUCT_ROWS = 1000

# Top tree levels, where evaluating every split on all rows is faster than per-row node lookups.
_TOP_LEVELS = 5

# Maximum number of cells for which a two-feature histogram still fits the CPU cache.
_PAIR_CELLS = 2**13

# Exceeds the number of objects the interpreter freezes itself, to detect an earlier gc.freeze().
_FEW_OBJECTS = 10_000

# Just below the cap on glibc's dynamic mmap threshold, which sets how much freed memory is reused.
_REUSED_BYTES = 30 * 2**20

# Tree depth and per-node arrays: split feature, highest bin routed left, and left child index.
Routes = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def read_first(items: Iterable, kernel: Callable) -> Iterator:
    """Run a kernel on a partition of bounded size, buffering its output until all input is read.

    A worker that writes megabytes while input is still pending can deadlock on its socket.
    """
    # The worker's GC after each task takes longer than a pass, so freeze the loaded modules.
    if gc.get_freeze_count() < _FEW_OBJECTS:
        gc.freeze()
    # Allocating and freeing this buffer lets blocks reuse memory instead of causing page faults.
    np.empty(_REUSED_BYTES, np.uint8)
    return iter([*kernel(items)])


def pack(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray] | None
) -> Iterator[pa.RecordBatch]:
    """Validate and serialize rows as ``PACKED`` blocks, in one-byte bins if ``edges`` is given."""

    def serialize_block(chunks: list[tuple]) -> pa.RecordBatch:
        ids, *fields = zip(*chunks)
        packed = ([np.concatenate(arrays, axis=-1).tobytes()] for arrays in fields)
        return pa.record_batch(
            [[ids[0]], *packed], names=["id", "x", "label", "weight"]
        )

    chunks, n_bytes = [], 0
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(len(batch), -1).T
        if edges is None:
            x = x.astype(PRECISION)
        label = batch["label"].to_numpy()
        weight = batch["weight"].to_numpy()
        if not (
            np.isfinite(x).all() and np.isfinite(weight).all() and (weight >= 0).all()
        ):
            raise ValueError(
                "features and weights must be finite, and weights not negative"
            )
        if not np.isin(label, (0, 1)).all():
            raise ValueError("labels must be 0 or 1")
        if edges is not None:
            x = np.array([*map(_bin_numbers, x, edges)])
        chunks.append(
            (batch["id"][0].as_py(), x, label.astype(np.uint8), weight.copy())
        )
        n_bytes += x.nbytes
        if n_bytes >= _BLOCK_BYTES:
            yield serialize_block(chunks)
            chunks, n_bytes = [], 0
    if chunks:
        yield serialize_block(chunks)


def _bin_numbers(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return (np.ascontiguousarray(values) > edges[:, None]).sum(axis=0, dtype=np.uint8)


def unpack(row, dtype: type) -> dict:
    """Deserialize a ``PACKED`` row into a block. Its ``weight`` is None if all weights are 1.

    Every pass reads the whole block, so small integer weights, such as class weights, use uint8.
    """
    label = np.frombuffer(row.label, np.uint8)
    weight = np.frombuffer(row.weight)
    if weight.max() <= np.iinfo(np.uint8).max and (weight == weight.round()).all():
        weight = weight.astype(np.uint8)
    x = np.frombuffer(row.x, dtype).reshape(-1, len(label))
    return {
        "id": row.id,
        "x": x,
        "label": label,
        "weight": weight if (weight != 1).any() else None,
    }


def folded(block: dict) -> dict:
    """Bit-pack a binned block for caching: three features per two bytes, if bins fit in five bits.

    The last third of the features is stored in the unused high bits of the first two thirds.
    """
    x, third = block["x"], len(block["x"]) // 3
    if not third or x.max() >= 32:
        return block
    packed, tail = x[:-third].copy(), x[-third:]
    packed[:third] |= tail << 5
    packed[third : 2 * third] |= tail >> 3 << 5
    return block | {"x": packed, "folded": third}


def _unpack_bins(block: dict) -> dict:
    """Restore a block bit-packed by ``folded`` to one byte per bin index."""
    if not (third := block.get("folded")):
        return block
    packed = block["x"]
    x = np.empty((len(packed) + third, packed.shape[1]), np.uint8)
    np.bitwise_and(packed, 31, out=x[:-third])
    tail = np.right_shift(packed[third : 2 * third], 2, out=x[-third:])
    tail &= 0b11000
    tail |= packed[:third] >> 5
    return block | {"x": x, "folded": 0}


def _take_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select values at sorted, unique indices, skipping the copy if all are selected."""
    return values if len(indices) == len(values) else values.take(indices)


def _route_top_levels(
    x: np.ndarray, routes: Routes, node: int, levels: int
) -> np.ndarray:
    """Return each row's node ``levels`` levels below ``node``, using vectorized byte operations."""
    _, feature, split_bin, left = routes
    if not levels or left[node] == node:
        return np.uint8(node)
    left_ids, right_ids = (
        _route_top_levels(x, routes, left[node] + side, levels - 1) for side in (0, 1)
    )
    node_ids = (x[feature[node]] > split_bin[node]).view(np.uint8)
    node_ids *= left_ids ^ right_ids
    node_ids ^= left_ids
    return node_ids


def _nodes(block: dict, rows: np.ndarray, routes: Routes) -> np.ndarray:
    """Return the ID of the node that each of the given rows reaches. A leaf routes to itself."""
    depth, feature, split_bin, left = routes
    x = block["x"]
    if len(left) == 1:
        return np.zeros(len(rows), np.intp)
    node_ids = _take_rows(_route_top_levels(x, routes, 0, _TOP_LEVELS), rows).astype(
        np.intp
    )
    offsets = feature * x.shape[1]
    for _ in range(depth - _TOP_LEVELS):
        node_ids = left.take(node_ids) + (
            x.take(offsets.take(node_ids) + rows) > split_bin.take(node_ids)
        )
    return node_ids


def _bag_rows(block: dict, seed: Sequence[int], copies: np.ndarray | None) -> tuple:
    """Return a tree's sampled row indices and the weights of all rows, identical in every pass.

    Each row's sample count is drawn from the 2**16 entries of ``copies``, or is 1 if that is None.
    """
    n_rows = len(block["label"])
    weight = block["weight"]
    if copies is None:
        return np.arange(n_rows), np.ones(n_rows) if weight is None else weight
    bits = np.random.PCG64([*seed, block["id"]]).random_raw(n_rows // 4 + 1)
    counts = copies.take(bits.astype("<u8", copy=False).view("<u2")[:n_rows])
    weight = counts if weight is None else np.multiply(counts, weight, dtype=float)
    return np.flatnonzero(counts > 0), weight


def _targets(block: dict, rows: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the logistic loss, or -1/1 labels if there are no margins."""
    sign = (2 * _take_rows(block["label"], rows).view(np.int8) - 1).astype(float)
    if "margin" not in block:
        return sign
    with np.errstate(over="ignore"):
        return (
            4.0 * sign / (1.0 + np.exp(2.0 * sign * _take_rows(block["margin"], rows)))
        )


def _encode_bin_pairs(
    columns: Sequence[np.ndarray], n_bins: int
) -> Iterator[np.ndarray]:
    """Encode each feature pair as a base-``n_bins`` index. An unpaired last one is unchanged."""
    for low, high in zip(columns[::2], columns[1::2]):
        yield np.multiply(high, n_bins, dtype=np.uint16) + low
    if len(columns) % 2:
        yield columns[-1]


def _width(request: tuple) -> int:
    """Return the number of candidate features per node in a request."""
    features = request[-1]
    return features if np.isscalar(features) else features.shape[1]


def _init_histogram(request: tuple, n_bins: int) -> np.ndarray:
    """Allocate a (feature, node, bin) histogram, sized for ``_encode_bin_pairs`` if small."""
    n_nodes = len(request[2])
    group_size = 2 if n_nodes * n_bins**2 <= _PAIR_CELLS else 1
    return np.zeros(
        (math.ceil(_width(request) / group_size), n_nodes, n_bins**group_size), complex
    )


def _finalize_histogram(
    sums: np.ndarray, request: tuple, n_bins: int, by_class: bool
) -> np.ndarray:
    """Convert the sums from ``_update_histogram`` to per-feature weights and weighted targets."""
    if sums.shape[2] > n_bins:
        joint = sums.reshape(*sums.shape[:2], n_bins, n_bins)
        marginals = np.stack([joint.sum(axis=2), joint.sum(axis=3)], axis=1)
        sums = marginals.reshape(-1, sums.shape[1], n_bins)[: _width(request)]
    return sums.real * (1 - 1j) + sums.imag * (1 + 1j) if by_class else sums


def _update_histogram(
    block: dict,
    request: tuple,
    sums: np.ndarray,
    n_bins: int,
    copies: np.ndarray | None,
) -> None:
    """Accumulate a block's rows into the histogram for one request, in place.

    Without margins a row's label determines its target, so only its weight is added: to the
    real part of the cell for background, and to the imaginary part for signal.
    """
    x, (seed, routes, nodes, features) = block["x"], request
    node_to_slot = np.full(len(routes[1]), -1)
    node_to_slot[nodes] = np.arange(len(nodes))
    rows, weight = _bag_rows(block, seed, copies)
    slots = node_to_slot.take(_nodes(block, rows, routes))
    selected = np.flatnonzero(slots >= 0)
    rows, slots = _take_rows(rows, selected), _take_rows(slots, selected)
    weight = _take_rows(weight, rows).astype(float, copy=False)
    if np.isscalar(features):
        columns = x
    elif len(nodes) == 1:
        columns = x[features[0]]
    else:
        columns = [
            x.take(offsets.take(slots) + rows) for offsets in features.T * x.shape[1]
        ]
    if sums.shape[2] > n_bins:
        columns = _encode_bin_pairs(columns, n_bins)
    cell_offsets = slots.astype(np.min_scalar_type(2 * sums[0].size)) * sums.shape[2]
    cell_indices = (cell_offsets + _take_rows(bins, rows) for bins in columns)
    if "margin" in block:
        values = np.empty(len(rows), complex)
        values.real, values.imag = weight, weight * _targets(block, rows)
    else:
        sums = sums.view(float)
        values = weight
        label = _take_rows(block["label"], rows)
        cell_indices = (2 * indices + label for indices in cell_indices)
    for cells, indices in zip(sums, cell_indices, strict=True):
        np.add.at(cells.reshape(-1), indices.astype(np.intp), values)


def histograms(
    blocks: Iterable[dict],
    requests: Sequence[tuple],
    n_bins: int,
    copies: np.ndarray | None,
) -> Iterator[list]:
    """Yield a list of each request's (feature, node, bin) histogram, then the total ``squares``.

    A request holds a tree's seed and routes, the nodes to split, and either per-node candidate
    features or the feature count, if all are used. Sums are complex so that one scatter-add updates
    both the weight (real part) and the weighted target (imaginary part). With few nodes, one
    scatter-add also covers two features. Either all blocks must have margins, or none.
    """
    squares, by_class, sums = (
        0.0,
        False,
        [_init_histogram(request, n_bins) for request in requests],
    )
    for block in map(_unpack_bins, blocks):
        squares, by_class = squares + block.get("squares", 0.0), "margin" not in block
        for request, histogram in zip(requests, sums):
            _update_histogram(block, request, histogram, n_bins, copies)
    yield [
        *(_finalize_histogram(*args, n_bins, by_class) for args in zip(sums, requests)),
        squares,
    ]


def joint_weights(blocks: Iterable[dict], shape: Sequence[int]) -> Iterator[list]:
    """Yield the weighted joint histogram of the label and all binned features."""
    weights = np.zeros(shape)
    for block in map(_unpack_bins, blocks):
        indices = np.ravel_multi_index((block["label"], *block["x"]), shape)
        np.add.at(
            weights.reshape(-1),
            indices,
            1.0 if block["weight"] is None else block["weight"],
        )
    yield [weights]


def add_tree(
    block: dict,
    seed: Sequence[int],
    routes: Routes,
    leaf_values: np.ndarray,
    copies: np.ndarray | None,
) -> dict:
    """Return the block with ``leaf_values`` added to ``margin``, and squared targets per leaf."""
    leaves = _nodes(block, np.arange(len(block["label"])), routes)
    rows, weight = _bag_rows(block, seed, copies)
    weighted_squares = _take_rows(weight, rows) * _targets(block, rows) ** 2
    squares = np.bincount(_take_rows(leaves, rows), weighted_squares, len(leaf_values))
    return block | {
        "margin": block.get("margin", 0.0) + leaf_values.take(leaves),
        "squares": squares,
    }


def without_margins(block: dict) -> tuple[dict, dict]:
    """Pair a block with empty margins for the first boosting round."""
    return block, {"fits": {}}


def boosting_histograms(
    pairs: Iterable[tuple[dict, dict]], asked: Mapping[int, tuple], n_bins: int
) -> Iterator[list]:
    """Compute histograms over (block, margins) pairs for each (request, copies) in ``asked``."""
    by_class, sums = False, {
        fit_id: _init_histogram(asked[fit_id][0], n_bins) for fit_id in asked
    }
    for block, margins in pairs:
        block, by_class = _unpack_bins(block), not margins["fits"]
        for fit_id, (request, copies) in asked.items():
            _update_histogram(
                block | margins["fits"].get(fit_id, {}),
                request,
                sums[fit_id],
                n_bins,
                copies,
            )
    yield [
        _finalize_histogram(sums[fit_id], request, n_bins, by_class)
        for fit_id, (request, _) in asked.items()
    ]


def next_margins(
    pair: tuple[dict, dict], rounds: Mapping[int, tuple], n_bins: int
) -> dict:
    """Add each fit's latest tree to a block's margins and compute the next root's histogram."""
    block = _unpack_bins(pair[0])
    margins = pair[1]
    fits = {}
    sums = []
    for fit_id, (tree_update, root_requests, copies) in rounds.items():
        updated_block = add_tree(
            block | margins["fits"].get(fit_id, {}), *tree_update, copies
        )
        fits[fit_id] = {"margin": updated_block["margin"]}
        sums += next(histograms([updated_block], root_requests, n_bins, copies))
    return {"fits": fits, "sums": sums}


def stored_sums(margins: Iterable[dict]) -> Iterator[list]:
    """Return the per-block sums precomputed by ``next_margins``."""
    return (block_margins["sums"] for block_margins in margins)


def _layer_views(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Split flat weights into per-layer matrix views, with one row per input plus a bias row."""
    ends = np.cumsum(
        [(n_inputs + 1) * n_outputs for n_inputs, n_outputs in pairwise(sizes)]
    )
    return [
        part.reshape(-1, size) for part, size in zip(np.split(weights, ends), sizes[1:])
    ]


def network_gradient(
    blocks: Iterable[dict], weights: np.ndarray, sizes: Sequence[int]
) -> Iterator[list]:
    """Yield the total cross-entropy loss and gradient of a sigmoid MLP with a softmax output."""
    loss, gradient = 0.0, np.zeros_like(weights)
    layers = _layer_views(weights.astype(PRECISION), sizes)
    layer_grads = _layer_views(gradient, sizes)
    negated_layers = [np.ascontiguousarray(-layer.T) for layer in layers[:-1]]
    buffers = [np.ones((size + 1, _PRODUCT_ROWS), PRECISION) for size in sizes[:-1]]
    for block in blocks:
        for start in range(0, len(block["label"]), _PRODUCT_ROWS):
            one_hot = (
                block["label"][start : start + _PRODUCT_ROWS]
                == np.arange(sizes[-1])[:, None]
            )
            inputs = [buffer[:, : one_hot.shape[1]] for buffer in buffers]
            inputs[0][:-1] = block["x"][:, start : start + _PRODUCT_ROWS]
            for layer, layer_input, layer_output in zip(
                negated_layers, inputs, inputs[1:]
            ):
                activations = np.matmul(layer, layer_input, out=layer_output[:-1])
                with np.errstate(over="ignore"):
                    np.exp(activations, out=activations)
                activations += 1.0
                np.divide(1.0, activations, out=activations)
            logits = layers[-1].T @ inputs[-1]
            logits -= logits.max(axis=0)
            logits -= np.log(np.exp(logits).sum(axis=0))
            loss -= (logits * one_hot).sum(dtype=float)
            delta = np.exp(logits) - one_hot
            for index in reversed(range(len(layers))):
                layer_grads[index] += inputs[index] @ delta.T
                if index:
                    activations = inputs[index][:-1]
                    delta = layers[index][:-1] @ delta
                    delta *= activations
                    delta *= np.subtract(1.0, activations, out=activations)
    yield [loss, gradient]
