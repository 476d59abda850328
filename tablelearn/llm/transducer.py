"""A read-only map from byte strings to lists of ids, stored as a minimal acyclic transducer in one flat buffer.

Keys share the states of their common prefixes, as in a trie. Each id is emitted on the first arc where all keys through
that arc agree on it. This leaves most suffixes without output, so identical suffixes share their states too (Mihov and
Maurel, 2000). The buffer is searched in place, so all workers on a machine can memory-map a single copy.
"""

from collections.abc import Mapping, Sequence
from functools import cache
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablelearn.llm.texts import as_list, lengths_to_offsets

# The end-of-key label ensures that no key is a prefix of another, so all keys share one final state.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1


class Transducer(NamedTuple):
    """A transducer stored as arrays of arcs. The last state is the initial state, and state 0 is the final state.

    Attributes:
        arcs: Each arc encoded as ``source_state * _NUM_LABELS + label``, in ascending order.
        targets: The target state of each arc.
        offsets: The start offset of each arc's output in ``ids``, followed by the end offset of the last one.
    """

    arcs: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> Self:
        """Build the minimal transducer that maps exactly these keys to their ids."""
        state_ids: dict[tuple, int] = {(): 0}

        def intern_state(*arcs: tuple) -> int:
            return state_ids.setdefault(arcs, len(state_ids))

        @cache
        def build_suffix(labels: tuple) -> int:
            return (
                intern_state((labels[0], (), build_suffix(labels[1:]))) if labels else 0
            )

        def build_state(
            sorted_entries: list[tuple], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for label, group in groupby(sorted_entries, lambda entry: entry[0][depth]):
                (labels, ids), *others = arc_entries = list(group)
                common_ids = (
                    commonprefix([entry[1] for entry in arc_entries]) if others else ids
                )
                target = (
                    build_state(arc_entries, depth + 1, len(common_ids))
                    if others
                    else build_suffix(labels[depth + 1 :])
                )
                arcs.append((label, common_ids[num_emitted:], target))
            return intern_state(*arcs)

        build_state(
            sorted(((*key, _END_LABEL), tuple(ids)) for key, ids in entries.items()),
            0,
            0,
        )
        arc_rows = [
            (state_id * _NUM_LABELS + arc[0], *arc[1:])
            for arcs, state_id in state_ids.items()
            for arc in arcs
        ]
        arcs, outputs, targets = list(zip(*arc_rows)) or [()] * 3
        ids = np.fromiter(chain.from_iterable(outputs), np.int32)
        return cls(
            np.array(arcs, np.int64),
            np.array(targets, np.int32),
            lengths_to_offsets(list(map(len, outputs))),
            ids,
        )

    @classmethod
    def map_file(cls, path: str) -> Self:
        """Memory-map a file in the :meth:`to_bytes` format, without loading or copying it."""
        data = np.asarray(np.memmap(path, np.int32, mode="r"))
        num_arcs = int(data[:2].view(np.int64)[0])
        arcs, *rest = np.split(data[2:], [2 * num_arcs, 3 * num_arcs, 4 * num_arcs + 1])
        return cls(arcs.view(np.int64), *rest)

    @property
    def states(self) -> int:
        """The number of states."""
        return int(self.arcs[-1]) // _NUM_LABELS + 1 if len(self.arcs) else 1

    def to_bytes(self) -> bytes:
        """Serialise as the number of arcs followed by the four arrays."""
        return b"".join(part.tobytes() for part in (np.int64(len(self.arcs)), *self))

    def look_up(self, keys: pa.Array) -> pa.ListArray:
        """Return the ids of each binary key, or null if it is not found. The traversal is vectorised across keys."""
        lengths = pc.binary_length(keys).to_numpy()
        data = np.frombuffer(b"".join(as_list(keys)), np.uint8).astype(np.int16)
        labels = np.insert(data, lengths_to_offsets(lengths)[1:], _END_LABEL)
        starts = lengths_to_offsets(lengths + 1)
        visited_arcs = np.zeros(len(labels), np.int32)
        is_found = np.zeros(len(keys), bool)
        active_keys = np.arange(len(keys) if len(self.arcs) else 0)
        positions = starts[active_keys]
        states = np.full(len(active_keys), self.states - 1)
        while len(active_keys):
            arc_codes = states.astype(np.int64) * _NUM_LABELS + labels[positions]
            visited_arcs[positions] = arc_idx = self.arcs.searchsorted(arc_codes).clip(
                max=len(self.arcs) - 1
            )
            has_arc = self.arcs[arc_idx] == arc_codes
            is_end = labels[positions] == _END_LABEL
            is_found[active_keys[has_arc & is_end]] = True
            remaining = np.flatnonzero(has_arc & ~is_end)
            active_keys = active_keys[remaining]
            positions = positions[remaining] + 1
            states = self.targets[arc_idx[remaining]]
        outputs = pa.ListArray.from_arrays(self.offsets, self.ids).take(
            visited_arcs[is_found.repeat(lengths + 1)]
        )
        key_offsets = outputs.offsets.take(lengths_to_offsets((lengths + 1) * is_found))
        return pa.ListArray.from_arrays(
            key_offsets, outputs.values, mask=pa.array(~is_found)
        )
