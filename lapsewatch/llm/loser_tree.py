"""K-way merge of sorted string runs using a longest common prefix (LCP) aware loser tree."""

from collections.abc import Sequence

_STRIDE = 32
_EXHAUSTED = -1


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge sorted runs of ``strings``. ``offsets`` holds each run's start, then the total count.

    ``lcps[i]`` is the LCP length of string ``i`` and its predecessor in the same run. Returns the
    string indices in merged order and the LCP array for that order.

    Each tree node stores its loser and the loser's LCP with the string that beat it. Along the
    previous winner's path, these LCPs are all relative to that winner, as is the LCP of its
    successor. The string with the longer LCP is therefore the smaller one. Bytes are compared only
    on a tie, starting after the known common prefix.
    """
    n_runs = len(offsets) - 1
    if not strings:
        return [], []
    run_ids = [
        run for run in range(n_runs) for _ in range(offsets[run], offsets[run + 1])
    ]
    losers = [0] * n_runs
    loser_lcps = [_EXHAUSTED] * n_runs

    winners = [None] * n_runs + [
        start if start < end else None for start, end in zip(offsets, offsets[1:])
    ]
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        if left is None or right is None:
            winners[node] = right if left is None else left
        else:
            winners[node], losers[node], loser_lcps[node] = _compare_strings(
                strings, left, right, 0
            )

    order, merged_lcps = [], []
    winner, winner_lcp = winners[1], 0
    while winner_lcp != _EXHAUSTED:
        order.append(winner)
        merged_lcps.append(winner_lcp)
        run = run_ids[winner]
        winner += 1
        winner_lcp = lcps[winner] if winner < offsets[run + 1] else _EXHAUSTED
        node = (n_runs + run) >> 1
        while node:
            loser_lcp = loser_lcps[node]
            if loser_lcp > winner_lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], winner_lcp = winner_lcp, loser_lcp
            elif loser_lcp == winner_lcp != _EXHAUSTED:
                result = _compare_strings(strings, winner, losers[node], winner_lcp)
                winner, losers[node], loser_lcps[node] = result
            node >>= 1
    return order, merged_lcps


def _compare_strings(
    strings: Sequence[bytes], left_idx: int, right_idx: int, lcp: int
) -> tuple[int, int, int]:
    """Return (smaller index, larger index, LCP) for two strings whose first ``lcp`` bytes match."""
    left = strings[left_idx]
    right = strings[right_idx]
    end = min(len(left), len(right))
    while (
        lcp + _STRIDE <= end and left[lcp : lcp + _STRIDE] == right[lcp : lcp + _STRIDE]
    ):
        lcp += _STRIDE
    while lcp < end and left[lcp] == right[lcp]:
        lcp += 1
    return (
        (left_idx, right_idx, lcp)
        if left[lcp : lcp + 1] <= right[lcp : lcp + 1]
        else (right_idx, left_idx, lcp)
    )
