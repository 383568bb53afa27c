"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

Construction starts from one state with an arc for each byte. Each merge of `left` and `right` is then applied in
order, in two steps (Berglund, Martens and van der Merwe, CIAA 2024):

- every state with a `left` arc gains an arc for the merged token, with the same target as `right`;
- all `left` arcs are redirected to a new copy of their target that has no `right` arc.

All arcs for a token share a target, so the transition table only records which arcs each state has. Its columns are
ordered so that each token is followed by all tokens that later merges form by extending it to the right. The first
step then only splits a column range, the second clears one range in one row, and rows are stored as ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

START_STATE = 0
_NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """DFA transition table. `columns`, `targets`, `lengths` and `shorter` are indexed by token id.

    A state's row, `gaps[rows[state]:rows[state + 1]]`, holds the start and exclusive end column of each range of
    missing arcs. `longest` maps each label prefix to the longest token it starts with, and `shorter` maps each token
    to the longest token that is a proper prefix of it.
    """

    longest: dict[bytes, int]
    shorter: list[int]
    lengths: list[int]
    columns: list[int]
    targets: list[int]
    rows: list[int]
    gaps: array

    def has_arc(self, state: int, token: int) -> bool:
        return (
            not bisect_right(
                self.gaps, self.columns[token], self.rows[state], self.rows[state + 1]
            )
            & 1
        )

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path from `START_STATE` whose labels concatenate to `word`.

        Uses longest-match search with backtracking. Each prefix of the word has exactly one path, so no position is
        entered twice and the search runs in linear time.
        """
        longest, word_length = self.longest, len(word)
        path, position, state = [], 0, START_STATE
        while position < word_length:
            end = position + 2
            while end <= word_length and word[position:end] in longest:
                end += 1
            token = longest[word[position : end - 1]]
            while token == _NO_TOKEN or not self.has_arc(state, token):
                if token == _NO_TOKEN:
                    token = path.pop()
                    position -= self.lengths[token]
                    state = self.targets[path[-1]] if path else START_STATE
                token = self.shorter[token]
            path.append(token)
            position += self.lengths[token]
            state = self.targets[token]
        return path


def compile_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Build the automaton. The vocabulary must contain all 256 bytes and the result of each merge."""
    alphabet = [bytes([byte]) for byte in range(256)]
    widths = _column_widths(alphabet, merges)
    start_column, end_column, next_column = {}, {}, 0
    for label in alphabet:
        start_column[label], end_column[label] = (
            next_column,
            next_column + widths[label],
        )
        next_column += widths[label]

    gaps = [array("I")]
    targets = dict.fromkeys(alphabet, START_STATE)
    for left, right in merges:
        if (
            left not in targets
            or right not in targets
            or bisect_right(gaps[targets[left]], start_column[right]) % 2
        ):
            continue  # Unreachable merge: these tokens are never adjacent after the earlier merges.
        gaps.append(
            _with_gap(gaps[targets[left]], start_column[right], end_column[right])
        )
        merged = left + right
        start_column[merged], end_column[merged] = (
            end_column[left] - widths[merged],
            end_column[left],
        )
        end_column[left] = start_column[merged]
        targets[merged] = targets[right]
        targets[left] = len(gaps) - 1
    return _build_transition_table(vocabulary, start_column, targets, gaps)


def _column_widths(
    alphabet: list[bytes], merges: Sequence[tuple[bytes, bytes]]
) -> dict[bytes, int]:
    """Count the columns per token: one for itself and one for each token formed by extending it to the right."""
    widths = dict.fromkeys(alphabet, 1)
    for left, right in merges:
        if left not in widths or right not in widths or left + right in widths:
            raise ValueError(
                f"The merge of {left!r} and {right!r} must make a new token from two earlier ones."
            )
        widths[left + right] = 1
    for left, right in reversed(merges):
        widths[left] += widths[left + right]
    return widths


def _with_gap(row: array, start: int, end: int) -> array:
    """Return a copy of `row` with the column range [`start`, `end`) merged into its gaps."""
    start_index = bisect_left(row, start)
    end_index = bisect_right(row, end)
    bounds = [
        bound
        for bound, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return row[:start_index] + array("I", bounds) + row[end_index:]


def _build_transition_table(
    vocabulary: Mapping[bytes, int],
    columns: dict[bytes, int],
    targets: dict[bytes, int],
    gaps: list[array],
) -> TokenAutomaton:
    """Prune unreachable states and index the lookup tables by token id."""
    state_ids = {
        state: index
        for index, state in enumerate(sorted({START_STATE, *targets.values()}))
    }
    labels = {vocabulary[label]: label for label in targets}
    longest = {b"": _NO_TOKEN}
    for prefix in sorted(
        {label[:end] for label in targets for end in range(1, len(label) + 1)}
    ):
        longest[prefix] = (
            vocabulary[prefix] if prefix in targets else longest[prefix[:-1]]
        )

    def index_by_token_id(value_fn: Callable[[bytes], int]) -> list[int]:
        return [
            value_fn(labels[token]) if token in labels else 0
            for token in range(max(labels) + 1)
        ]

    return TokenAutomaton(
        longest=longest,
        shorter=index_by_token_id(lambda label: longest[label[:-1]]),
        lengths=index_by_token_id(len),
        columns=index_by_token_id(columns.get),
        targets=index_by_token_id(lambda label: state_ids[targets[label]]),
        rows=list(accumulate((len(gaps[state]) for state in state_ids), initial=0)),
        gaps=array("I", chain.from_iterable(gaps[state] for state in state_ids)),
    )
