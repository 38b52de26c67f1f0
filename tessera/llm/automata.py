"""Probabilistic automata learned from example strings.

A prefix tree of the examples is folded together state by state: two states merge if the
frequencies with which they end or continue do not differ significantly, and neither do
those of the states behind them.
"""

from __future__ import annotations

import math

#: Characters count as one of these kinds, any other as itself.
KINDS = {c: kind for kind, chars in {
    "0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ",
}.items() for c in chars}
UNSEEN = 1e-4  # probability of a step that no example took


class State:
    """How many examples reached a state and ended there, and by kind of character how
    many went on (``taken``) and where to (``next``)."""

    __slots__ = ("passes", "ends", "taken", "next")

    def __init__(self):
        self.passes, self.ends = 0, 0
        self.taken: dict[str, int] = {}
        self.next: dict[str, State] = {}

    def step(self, kind: str) -> State:
        self.taken[kind] = self.taken.get(kind, 0) + 1
        return self.next.setdefault(kind, State())

    def absorb(self, other: State) -> None:
        """Add the counts of another state and of the tree behind it."""
        waiting = [(self, other)]
        while waiting:
            own, new = waiting.pop()
            own.passes += new.passes
            own.ends += new.ends
            for kind, state in new.next.items():
                own.taken[kind] = own.taken.get(kind, 0) + new.taken[kind]
                if kind in own.next:
                    waiting.append((own.next[kind], state))
                else:
                    own.next[kind] = state


def compatible(a: State, b: State, width: float) -> bool:
    """Whether two states, and those behind them, differ by no more than chance allows.

    Shares are compared by Hoeffding's bound; ``width`` sets the confidence.
    """
    waiting, seen = [(a, b)], set()
    while waiting:
        a, b = waiting.pop()
        if (id(a), id(b)) in seen:
            continue
        seen.add((id(a), id(b)))
        allowed = width * (a.passes**-0.5 + b.passes**-0.5)
        shares = [(a.ends, b.ends), *((a.taken.get(k, 0), b.taken.get(k, 0)) for k in a.taken.keys() | b.taken.keys())]
        if any(abs(x / a.passes - y / b.passes) > allowed for x, y in shares):
            return False
        waiting += [(a.next[k], b.next[k]) for k in a.next.keys() & b.next.keys()]
    return True


class Automaton:
    """Log probabilities of ending in each state and of its steps to others."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        root = State()
        for text in examples:
            state = root
            state.passes += 1
            for c in text:
                state = state.step(KINDS.get(c, c))
                state.passes += 1
            state.ends += 1
        width = math.sqrt(0.5 * math.log(2 / confidence))
        settled = {id(root): root}
        while border := [(s, k) for s in settled.values() for k, t in s.next.items() if id(t) not in settled]:
            # The best supported state first: it decides what later ones merge into.
            parent, kind = max(border, key=lambda b: (b[0].next[b[1]].passes, b[1]))
            state = parent.next[kind]
            twin = next((s for s in settled.values() if compatible(s, state, width)), None)
            if twin is None:
                settled[id(state)] = state
            else:
                parent.next[kind] = twin
                twin.absorb(state)
        number = {key: i for i, key in enumerate(settled)}
        log = lambda count, state: math.log(max(UNSEEN, count / max(1, state.passes)))
        self.ends = [log(s.ends, s) for s in settled.values()]
        self.steps = [{k: (log(s.taken[k], s), number[id(t)]) for k, t in s.next.items()} for s in settled.values()]

    def likelihood(self, text: str) -> float:
        """Mean log probability per step, the end included; higher is more typical."""
        state, total = 0, 0.0
        for c in text:
            step = self.steps[state].get(KINDS.get(c, c))
            if step is None:
                total += math.log(UNSEEN)
            else:
                total += step[0]
                state = step[1]
        return (total + self.ends[state]) / (len(text) + 1)
