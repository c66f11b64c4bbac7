"""State machines for byte-level BPE: a bytes-to-tokens encoder and a streaming UTF-8 decoder."""

from __future__ import annotations

import math
from os.path import commonprefix

Tokens = tuple[int, ...]

MAX_TRANSITIONS = 400_000


class MergeTransducer:
    """A finite-state transducer that produces the same tokens as rank-ordered BPE merging.

    It relies on a property of BPE: a token sequence is the encoding of its bytes if and only if
    every adjacent pair is the encoding of that pair's bytes (Berglund, Martens and van der Merwe,
    "Constructing a BPE Tokenization DFA", 2024). An automaton that guesses token boundaries and
    validates adjacent pairs is therefore correct, but nondeterministic.

    Here a state is the bytes read but not yet emitted, and represents all candidate tokenizations
    that are still viable. A transition emits their common prefix, so the lookahead is bounded by
    the vocabulary rather than the input. Transitions are computed lazily and cached, up to
    ``max_transitions``, because the full table would be far too large.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self._longest = max(map(len, ranks))
        self._max_transitions = max_transitions
        self._forget()

    def encode(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token. An exact vocabulary match is returned as a single token."""
        if pretoken in self._ranks:
            return [self._ranks[pretoken]]
        tokens, state = [], b""
        for i in range(len(pretoken)):
            emitted, state = self.step(state, pretoken[i : i + 1])
            tokens += emitted
        return [*tokens, *self._tokens(state)]

    def step(self, state: bytes, byte: bytes) -> tuple[Tokens, bytes]:
        """Consume one byte and return the emitted tokens and the next state."""
        pending = state + byte
        return self._transitions.get(pending) or self._determinise(pending)

    def _determinise(self, pending: bytes) -> tuple[Tokens, bytes]:
        if len(self._transitions) >= self._max_transitions:
            self._forget()
        starts = range(max(0, len(pending) - self._longest), len(pending) + 1)
        candidates = [
            self._tokens(pending[:i]) for i in starts if pending[i:] in self._unfinished
        ]
        emitted = commonprefix(candidates)
        n_emitted_bytes = sum(len(self._bytes[token]) for token in emitted)
        transition = self._transitions[pending] = (emitted, pending[n_emitted_bytes:])
        return transition

    def _tokens(self, data: bytes) -> Tokens:
        """Encode ``data`` incrementally, starting from its longest cached prefix."""
        cached_len = len(data)
        while data[:cached_len] not in self._encodings:
            cached_len -= 1
        for end in range(cached_len + 1, len(data) + 1):
            self._encodings[data[:end]] = self._with_last_token(data[:end])
        return self._encodings[data]

    def _with_last_token(self, data: bytes) -> Tokens:
        for start in range(max(0, len(data) - self._longest), len(data) - 1):
            if (suffix := data[start:]) in self._ranks:
                prefix_tokens = self._encodings[data[:start]]
                pair = (
                    [self._bytes[prefix_tokens[-1]], suffix]
                    if prefix_tokens
                    else [suffix]
                )
                if self._merged(b"".join(pair)) == pair:
                    return (*prefix_tokens, self._ranks[suffix])
        return (*self._encodings[data[:-1]], self._ranks[data[-1:]])

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply BPE merges to ``data``. Used to check whether two tokens can be adjacent."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], math.inf) for i in range(len(data) - 1)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], math.inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], math.inf)
        return parts

    def _forget(self) -> None:
        self._transitions: dict[bytes, tuple[Tokens, bytes]] = {}
        self._encodings: dict[bytes, Tokens] = {b"": ()}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles tokens ending in the middle of a character.

    The bytes of an incomplete character are buffered between calls. Invalid bytes are replaced with
    U+FFFD, exactly as if the whole stream were decoded at once.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        data = self._held + data
        n_buffered = n_missing = 0
        # UTF-8 is self-synchronizing, so the last three bytes determine the state.
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                n_buffered = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and n_missing > 1:
                n_buffered = n_buffered + 1
                n_missing = n_missing - 1
            else:
                n_buffered = n_missing = 0
        complete, self._held = (
            data[: len(data) - n_buffered],
            data[len(data) - n_buffered :],
        )
        return complete.decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended in the middle of a character."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
