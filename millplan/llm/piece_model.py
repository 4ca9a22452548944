"""A SentencePiece model as tasks use it: to mark texts, cut them into chunks, segment those and decode ids."""

import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from millplan.llm.tasks import to_binary_array, sizes_to_offsets, flatten_bytes
from millplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
CHUNKS_PER_CALL = 4096

# A model file is a protocol buffer, in which later fields override earlier ones. This is the field
# normalizer_spec with an empty character map, no dummy prefix and no removal of white space.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_MID_PIECE_MARKER = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_SPACE = ord(" ")


class SentencePieceModel:
    """In a marked text, a space stands for the marker. A chunk is a run of markers and the word after it."""

    def __init__(self, definition: bytes):
        self._whole = SentencePieceProcessor(model_proto=definition)
        self._bare = SentencePieceProcessor(model_proto=definition + _NO_NORMALISATION)
        self._pieces = self._whole.id_to_piece(list(range(len(self._whole))))
        self._may_cut = SPACE_MARKER in self._pieces and not any(
            map(_MID_PIECE_MARKER.search, self._pieces)
        )
        self.begin_id, self.end_id = self._whole.bos_id(), self._whole.eos_id()
        self._decoding = None

    def mark(self, text: str) -> bytes:
        """The text as the model normalises it, with its dummy prefix."""
        return self._whole.normalize(text).replace(SPACE_MARKER, " ").encode()

    def chunks(self, marked: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The chunks of marked texts end to end, and the offsets of the texts among them.

        If some piece of the model reaches from a word across a marker, each text is a single chunk.
        """
        content, text_starts = flatten_bytes(marked)
        is_start = np.zeros(len(content) + 1, bool)
        is_marker = content == _SPACE
        if self._may_cut:
            is_start[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(content, starts).dictionary_encode(), np.searchsorted(
            starts, text_starts
        )

    def segment(self, chunks: Sequence[bytes]) -> Iterator[bytes]:
        """The ids of each chunk, as 32-bit integers."""
        for first in range(0, len(chunks), CHUNKS_PER_CALL):
            for ids in self._bare.encode(
                chunks[first : first + CHUNKS_PER_CALL], num_threads=1
            ):
                yield array("i", ids).tobytes()

    def token_bytes(self) -> list[bytes]:
        """What each id stands for in the middle of a text."""

        def surface(piece_id: int, piece: str) -> bytes:
            if self._whole.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            is_special = self._whole.is_control(piece_id) or self._whole.is_unknown(
                piece_id
            )
            return (
                self._whole.decode([piece_id])
                if is_special
                else piece.replace(SPACE_MARKER, " ")
            ).encode()

        return [surface(*numbered) for numbered in enumerate(self._pieces)]

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids. Null ids are skipped, and ids that the model lacks read as unknown."""
        self._decoding = self._decoding or self._decoding_tables()
        surfaces, is_control, is_silent, is_continuation = self._decoding
        size, flat = len(self._pieces), lists.flatten()
        ids = flat.drop_null().to_numpy()
        ids = np.where((ids >= 0) & (ids < size), ids, self._whole.unk_id())
        starts = sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        if flat.null_count:
            starts = sizes_to_offsets(flat.is_valid().to_numpy(zero_copy_only=False))[
                starts
            ]

        shown = np.append(np.flatnonzero(~is_silent[ids]), len(ids))
        firsts = shown[np.searchsorted(shown, starts[:-1])]
        after_control = np.flatnonzero(is_control[ids[:-1]]) + 1
        severed = after_control[is_continuation[ids[after_control]]]
        ids[np.arange(len(ids)) <= np.repeat(firsts, np.diff(starts))] += size
        ids[severed] = 2 * size
        content, offsets = flatten_bytes(surfaces.take(ids))
        return pa.array(
            map(
                _decode_with_replacement,
                to_binary_array(content, offsets[starts]).to_pylist(),
            ),
            pa.string(),
        )

    def _decoding_tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all ids, then of all as a text's first, then a stray byte; and three flags for each id.

        A silent id leaves the text unbegun, so that the id after it still loses the dummy prefix.
        """
        model = self._whole
        ids = range(len(self._pieces))
        inner = self.token_bytes()
        word = next(at for at in ids if re.fullmatch(rb" \w+", inner[at]))
        first = [
            inner[at] if model.is_byte(at) else model.decode([at]).encode()
            for at in ids
        ]
        return (
            pa.array([*inner, *first, b"\xff"], pa.large_binary()),
            np.array([model.is_control(at) for at in ids]),
            np.array(
                [
                    not first[at] and model.decode([at, word]) == model.decode([word])
                    for at in ids
                ]
            ),
            np.array([b"\x80" <= surface < b"\xc0" for surface in inner]),
        )


def gather_token_ids(
    segmented: pa.Array, places: pa.Array | np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts end to end and their offsets, given the place of each of their chunks among segmented ones."""
    ids, offsets = flatten_bytes(segmented.take(places))
    return ids.view(np.int32), offsets[starts] // 4


def _decode_with_replacement(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )
