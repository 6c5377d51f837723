"""Learn string formats as probabilistic automata using state merging (ALERGIA).

Transitions are keyed by character class so that random keys share paths. Each state also counts
individual characters, so a fixed prefix is learned with probability close to one.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

_END_SYMBOL = ""
_CHARACTER_CLASSES = {
    character: members
    for members in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for character in members
}
# Additive smoothing pseudocount for unseen characters, as a fraction of one example.
_PRIOR = 0.1
# Longer examples are read in full but down-weighted to this length so that they do not dominate.
_MAX_WEIGHT_CHARS = 128


@dataclass(eq=False)
class _State:
    """An automaton state. ``seen`` holds weighted counts of next characters and the end symbol."""

    seen: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)

    def events(self) -> Counter:
        class_counts = Counter()
        for character, count in self.seen.items():
            class_counts[_get_character_class(character)] += count
        return self.seen | class_counts


@dataclass(frozen=True)
class Automaton:
    """Per-state transition tables that map each character to (log probability, next state)."""

    steps: tuple[dict[str, tuple[float, int]], ...]

    def log_likelihood(self, text: str, unseen_log_prob: float = -math.inf) -> float:
        """Score a full string. A missing transition adds ``unseen_log_prob`` and self-loops."""
        total, state = 0.0, 0
        for character in text:
            log_prob, state = self.steps[state].get(character) or (
                unseen_log_prob,
                state,
            )
            total += log_prob
            if total == -math.inf:
                return total
        return total + self.steps[state].get(_END_SYMBOL, (unseen_log_prob,))[0]


def learn_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Build a prefix tree from the examples and merge statistically equivalent states.

    Frontier states are visited most frequent first. Each is merged into the first red (retained)
    state that passes Hoeffding's test at ``significance``, or else promoted to red. Empty input
    produces an automaton that accepts nothing.
    """
    red_states = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (parent, label, child)
        for parent in red_states
        for label, child in parent.children.items()
        if child not in red_states
    ]:
        parent, label, state = max(frontier, key=lambda edge: edge[2].seen.total())
        target = next(
            (s for s in red_states if _are_states_compatible(s, state, significance)),
            None,
        )
        if target is None:
            red_states.append(state)
        else:
            parent.children[label] = target
            _fold(target, state)
    state_ids = {state: state_id for state_id, state in enumerate(red_states)}
    return Automaton(
        tuple(_build_transitions(state, state_ids) for state in red_states)
    )


def _get_character_class(character: str) -> str:
    return _CHARACTER_CLASSES.get(character, character)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        weight = _MAX_WEIGHT_CHARS / max(len(example), _MAX_WEIGHT_CHARS)
        for character in example:
            state.seen[character] += weight
            state = state.children.setdefault(_get_character_class(character), _State())
        state.seen[_END_SYMBOL] += weight
    return root


def _are_states_compatible(
    red_state: _State, candidate: _State, significance: float
) -> bool:
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, candidate)]
    while stack:
        state_a, state_b = stack.pop()
        n_a, n_b = state_a.seen.total(), state_b.seen.total()
        tolerance = scale * (n_a**-0.5 + n_b**-0.5)
        if tolerance >= 1:
            continue
        counts_a, counts_b = state_a.events(), state_b.events()
        if any(
            abs(counts_a[k] / n_a - counts_b[k] / n_b) > tolerance
            for k in counts_a | counts_b
        ):
            return False
        common_labels = state_a.children.keys() & state_b.children.keys()
        stack += [
            (state_a.children[label], state_b.children[label])
            for label in common_labels
        ]
    return True


def _fold(red_state: _State, candidate: _State) -> None:
    stack = [(red_state, candidate)]
    while stack:
        target, source = stack.pop()
        target.seen.update(source.seen)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                stack.append((target.children[label], child))


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    """Build smoothed transitions for every character listed in each observed class label."""
    targets = {
        character: child
        for label, child in state.children.items()
        for character in label
    }
    if state.seen[_END_SYMBOL]:
        targets[_END_SYMBOL] = state
    total = state.seen.total() + _PRIOR * len(targets)
    return {
        character: (
            math.log((state.seen[character] + _PRIOR) / total),
            state_ids[child],
        )
        for character, child in targets.items()
    }
