"""Byte-level BPE encoding and decoding with a transducer built as it is needed.

BPE joins neighbouring tokens in order of rank until nothing can be joined.  The
same result can be read from left to right.  Two tokens may stand next to each
other exactly if joining their bytes anew gives the two back; and in the encoding
of every prefix of a text, the last token is the longest vocabulary entry that ends
there and may follow the encoding of what comes before it.

So the merges are compiled into a finite-state machine over bytes.  Its state is the
longest end of the input that begins some token.  A later token begins within it, which
bounds the lookahead: tokens before it that all ways to go on share are final, and given
out.  Each state lists the tokens that can end there.  States, transitions and the permitted
neighbours are worked out when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from forecourt.llm.text_arrays import chunks

# How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that are read before final tokens are looked for.
WINDOW = 512
# Pieces and neighbour pairs remembered by one worker; when full, it starts anew.
REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begins = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        self.split = regex.compile(pattern).findall
        self.states: dict[bytes, int] = {b"": 0}
        self.ends: list[tuple[bytes, list[tuple[int, int]]]] = [(b"", [])]
        self.moves: dict[int, int] = {}
        self.allowed: dict[int, bool] = {}
        self.edges: dict[int, list[tuple[bytes, int]]] = {}
        self.pieces: dict[str, bytes] = {}

    def _join(self, text: bytes, below: int = 1 << 62) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank, leftmost first.
        Joins of rank ``below`` or more are left out."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _parts(self, token: bytes) -> list[bytes]:
        """The two tokens that ``token`` is joined from (itself, if it is never made)."""
        own = self.ranks[token]
        parts = self._join(token, own)
        return parts if len(parts) == 2 else [token]

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (-1) edge of ``token`` while it is put
        together, each with the rank of the join that ends it."""
        key = token << 1 | (side & 1)
        known = self.edges.get(key)
        if known is None:
            text, until, known = self.tokens[token], 1 << 62, []
            while True:
                known.append((text, until))
                parts = self._parts(text) if len(text) > 1 else [text]
                if len(parts) == 1:
                    break
                text, until = parts[side], self.ranks[text]
            self.edges[key] = known
        return known

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no join crosses from ``left`` (-1: the start of a piece) to ``right``.

        A token has a higher rank than its parts, so joins happen in order of rank:
        two neighbours are joined if neither is used up before.  Of two joins of one
        rank, the left one comes first."""
        if left < 0:
            token = self.tokens[right]
            free = len(token) == 1 or len(self._parts(token)) == 2
        else:
            rank = self.ranks.get
            free = not any(rank(a + b, 1 << 62) < a_until and rank(a + b) <= b_until
                           for a, a_until in self._edge(left, -1) for b, b_until in self._edge(right, 0))
        if len(self.allowed) >= 2 * REMEMBERED:
            self.allowed.clear()
        self.allowed[(left + 1) << 32 | right] = free
        return free

    def _move(self, state: int, byte: int) -> int:
        """The state after ``byte``.  There are at most as many as token beginnings."""
        end = self.ends[state][0] + bytes([byte])
        while end not in self.begins:
            end = end[1:]
        found = self.states.get(end)
        if found is None:
            found = self.states[end] = len(self.ends)
            here = [(self.ranks[end[i:]], len(end) - i) for i in range(len(end)) if end[i:] in self.ranks]
            self.ends.append((end, here))
        self.moves[state << 8 | byte] = found
        return found

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """The encoding of each piece by itself.  What a piece shares with the start
        of the one before is not read again, so sorted pieces take half the time."""
        last, states, before = [-1], [0], b""       # after each prefix: the last token, the state
        moves, allowed, ends = self.moves, self.allowed, self.ends
        for text in pieces:
            whole = self.ranks.get(text)
            if whole is not None:
                yield [whole]
                continue
            same = 0
            for x, y in zip(text, before):
                if x != y:
                    break
                same += 1
            del last[same + 1:], states[same + 1:]
            state, ids, done = states[-1], [], 0
            for begin in range(same, len(text), WINDOW):
                if begin > same:
                    final = self._final(last, range(begin - len(ends[state][0]), begin + 1), done)
                    ids += self._read_back(last, final, done)
                    done = final
                for i in range(begin, min(begin + WINDOW, len(text))):
                    after = moves.get(state << 8 | text[i])
                    state = self._move(state, text[i]) if after is None else after
                    states.append(state)
                    for token, length in ends[state][1]:
                        left = last[i + 1 - length]
                        free = allowed.get((left + 1) << 32 | token)
                        if free or free is None and self._may_follow(left, token):
                            last.append(token)
                            break
                    else:
                        raise ValueError("the vocabulary is not one that joining in order of rank can make")
            before = text
            yield ids + self._read_back(last, len(text), done)

    def _read_back(self, last: list[int], end: int, start: int) -> list[int]:
        """The tokens between two places, from the last token before each place."""
        ids = []
        while end > start:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def _final(self, last: list[int], live: range, done: int) -> int:
        """The last place where a token ends whichever of the ``live`` places the next begins at."""
        shared = None
        for place in live:
            ends = {place}
            while place > done:
                place -= len(self.tokens[last[place]])
                ends.add(place)
            shared = ends if shared is None else shared & ends
        return max(shared)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        cut, known = [self.split(text) for text in texts], self.pieces
        new = sorted(set().union(*cut).difference(known))
        known.update(zip(new, (struct.pack(f"<{len(ids)}I", *ids)
                               for ids in self.encode_pieces(piece.encode() for piece in new))))
        packed = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        if len(known) > REMEMBERED:
            known.clear()
        return packed

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_stream(transducer: Transducer, parts: Iterable[bytes]) -> Iterator[str]:
    """Text for ids that arrive in parts.  A character whose bytes are spread over
    several tokens or parts is given out once it is complete; a broken one
    becomes U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield state.decode(transducer.decode(ids))
    yield state.decode(b"", True)


_ready: dict[tuple[int, int], Transducer] = {}


def _transducer(key: tuple[int, int], lines: bytes) -> Transducer:
    """Built once in each worker, so that it keeps what it remembers."""
    if key not in _ready:
        _ready.clear()
        _ready[key] = Transducer({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines.split(b"\n"))})
    return _ready[key]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit)
    for every document; with ``decode`` also ``decoded``, the text that the ids stand
    for.  A null text counts as empty.  Whole texts are encoded, without special tokens.

    The vocabulary, whose size does not depend on the input, is sent to each worker.
    """
    lines = b"\n".join(base64.b64encode(t) + b" %d" % r for t, r in ranks.items())
    key = (len(lines), hash(lines))

    def slices(ids: bytes, size: int = 1 << 16) -> Iterator[bytes]:
        return (ids[i:i + size] for i in range(0, len(ids), size))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducer(key, lines)
        for batch, _ in chunks(batches):
            ids = machine.encode(text or "" for text in batch.column(1).to_pylist())
            columns = [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            names = ["doc_id", "n_tokens", "ids"]
            if decode:
                columns.append(pa.array(["".join(decode_stream(machine, slices(x))) for x in ids], pa.string()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary" + (", decoded string" if decode else ""))


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
