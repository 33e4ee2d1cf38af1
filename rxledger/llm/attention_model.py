"""A small causal self-attention model over words, in numpy.

One attention head reads the window before each word; a hidden layer then
predicts the class of the next word. A word's class is that of its first subword
id. Frequent ids have a class each; the others share classes with ids that have
the same neighbours. Inside a class the counts of the corpus decide. So the
probabilities of all words sum to one, at a fraction of the cost of a softmax
over the vocabulary.
"""

from __future__ import annotations

import numpy as np

#: Words of a window, and how many of them are context that an earlier window has scored.
WINDOW, CONTEXT = 48, 8
WIDTH, HIDDEN = 16, 32
CLASSES, OWN_CLASS = 128, 64
#: Frequent ids whose presence before or after an id tells what it is like.
HEADS = 48
#: Ids with an input vector each; the others share the last.
INPUTS = 1024
SHAPES = {
    "embed": (INPUTS, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
    "hidden": (2 * WIDTH, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN, CLASSES), "out_bias": (CLASSES,),
}
_EARLIER = np.tril(np.ones((WINDOW, WINDOW), np.float32))[CONTEXT:]


def alike(neighbours: np.ndarray, weight: np.ndarray, groups: int, passes: int = 12) -> np.ndarray:
    """Groups rows of neighbour counts by k-means on the square roots of their shares."""
    points = np.sqrt(neighbours / np.maximum(1, neighbours.sum(1, keepdims=True)))
    centres = points[np.linspace(0, min(6 * groups, len(points) - 1), groups).astype(int)].copy()
    for _ in range(passes):
        group = (points @ centres.T - 0.5 * (centres * centres).sum(1)).argmax(1)
        mass = np.bincount(group, weight, groups)
        for g in np.flatnonzero(mass):
            own = group == g
            centres[g] = weight[own] @ points[own] / mass[g]
    return group


class Classes:
    """Input numbers and classes of all ids.

    ``first`` counts the words that begin with each id, ``last`` those that end
    with it. The share of a word in its class is its count over ``mass``.
    """

    def __init__(self, first: np.ndarray, last: np.ndarray, neighbours: np.ndarray):
        rank = np.empty(last.size, np.int64)
        rank[np.argsort(-last, kind="stable")] = np.arange(last.size)
        self.input = np.minimum(rank, INPUTS - 1).astype(np.int32)
        order = np.argsort(-first, kind="stable")
        self.of = np.empty(first.size, np.int32)
        self.of[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
        self.of[order[OWN_CLASS:]] = OWN_CLASS + alike(neighbours[order[OWN_CLASS:]], first[order[OWN_CLASS:]] + 0.1, CLASSES - OWN_CLASS)
        self.mass = np.bincount(self.of, first, CLASSES)
        self.log_mass = np.log((self.mass + 0.1) / (self.mass + 0.1).sum()).astype(np.float32)


def start(classes: Classes) -> dict[str, np.ndarray]:
    """The same first weights for everyone; the output begins with the classes' frequencies."""
    random = np.random.default_rng(7)
    weights = {k: (random.standard_normal(s) * (0.1 if k in ("embed", "place") else s[0] ** -0.5)).astype(np.float32) for k, s in SHAPES.items()}
    weights["out"] *= 0.1
    return weights | {"hidden_bias": np.zeros(HIDDEN, np.float32), "out_bias": classes.log_mass.copy()}


def flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def unflat(values: np.ndarray) -> dict[str, np.ndarray]:
    """The opposite of ``flat``; 32-bit values are not copied, so a change to them changes the weights."""
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
    return {k: part.reshape(s).astype(np.float32, copy=False) for (k, s), part in zip(SHAPES.items(), np.split(np.asarray(values), ends[:-1]))}


def windows(row_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of each window, and which of them belong to its text.

    Each window scores the tokens after its context, so that all windows of a
    text score each token once.
    """
    step = WINDOW - CONTEXT
    count = -(-np.diff(row_at) // step)
    row = np.repeat(np.arange(count.size), count)
    number = np.arange(row.size) - np.repeat(count.cumsum() - count, count)
    place = (row_at[row] + number * step - CONTEXT)[:, None] + np.arange(WINDOW)
    return place, (place >= row_at[row][:, None]) & (place < row_at[row + 1][:, None])


def _attend(w: dict, inputs: np.ndarray, real: np.ndarray):
    """What each token after the context sees: itself and the mean of the values before it, weighted by attention."""
    x = w["embed"][inputs]
    x += w["place"]
    all_three = np.concatenate([w["query"] * np.float32(WIDTH**-0.5), w["key"], w["value"]], 1)
    q, k, v = np.split((x.reshape(-1, WIDTH) @ all_three).reshape(*inputs.shape, 3 * WIDTH), 3, axis=2)
    q = q[:, CONTEXT:]
    a = q @ k.transpose(0, 2, 1)
    np.exp(_bounded(a), out=a)
    a *= _EARLIER
    a *= real[:, None]
    a /= np.maximum(a @ np.ones((WINDOW, 1), np.float32), np.float32(1e-30))
    seen = a @ v
    return x, q, k, v, a, seen, np.concatenate([x[:, CONTEXT:], seen], 2).reshape(-1, 2 * WIDTH)


def _predict(w: dict, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer, and the probabilities of all classes."""
    h = both @ w["hidden"]
    h += w["hidden_bias"]
    np.maximum(h, 0, out=h)
    p = h @ w["out"]
    p += w["out_bias"]
    np.exp(_bounded(p), out=p)
    p /= (p @ np.ones(CLASSES, np.float32) + np.float32(1e-30))[:, None]
    return h, p


def log_probabilities(w: dict, classes: Classes, before: np.ndarray, ids: np.ndarray, row_at: np.ndarray, at_once: int = 32) -> np.ndarray:
    """Natural log probabilities of the classes of all words, which begin with ``ids`` and follow words that end with ``before``.

    Windows score the words in order, each once, so results line up.
    """
    place, valid = windows(row_at)
    np.clip(place, 0, max(0, ids.size - 1), out=place)
    inputs, target = classes.input[before], classes.of[ids]
    result = np.empty(ids.size)
    done = 0
    for k in range(0, len(place), at_once):
        real = valid[k : k + at_once]
        both = _attend(w, inputs[place[k : k + at_once]], real.astype(np.float32))[-1]
        _, p = _predict(w, both[np.flatnonzero(real[:, CONTEXT:])])
        result[done : done + len(p)] = np.log(p[np.arange(len(p)), target[done : done + len(p)]] + 1e-30)
        done += len(p)
    return result


def _bounded(scores: np.ndarray) -> np.ndarray:
    """Scores beyond 60 become 60, in place, so that no exponential overflows."""
    return np.minimum(scores, 60, out=scores) if scores.size and scores.max() > 60 else scores


def gradient(w: dict, inputs: np.ndarray, valid: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean loss over the words that some windows score."""
    real = valid.astype(np.float32)
    x, q, k, v, a, seen, both = _attend(w, inputs, real)
    scored = np.flatnonzero(valid[:, CONTEXT:])
    both = both[scored]
    h, p = _predict(w, both)
    p[np.arange(len(p)), target[:, CONTEXT:].reshape(-1)[scored]] -= 1
    p *= np.float32(1 / max(1, len(p)))
    every = np.ones(len(p), np.float32)
    g = {"out": (p.T @ h).T, "out_bias": every @ p}
    dh = p @ w["out"].T
    dh *= h > 0
    g |= {"hidden": both.T @ dh, "hidden_bias": every @ dh}
    dboth = np.zeros((seen.shape[0] * seen.shape[1], 2 * WIDTH), np.float32)
    dboth[scored] = dh @ w["hidden"].T
    dboth = dboth.reshape(*seen.shape[:2], 2 * WIDTH)
    do = dboth[..., WIDTH:]
    ds = do @ v.transpose(0, 2, 1)
    ds -= np.einsum("bij,bij->bi", do, seen)[..., None]
    ds *= a
    dall = np.zeros((*inputs.shape, 3 * WIDTH), np.float32)
    dall[:, CONTEXT:, :WIDTH] = ds @ k
    dall[:, CONTEXT:, :WIDTH] *= np.float32(WIDTH**-0.5)
    dall[..., WIDTH : 2 * WIDTH] = ds.transpose(0, 2, 1) @ q
    dall[..., 2 * WIDTH :] = a.transpose(0, 2, 1) @ do
    dall = dall.reshape(-1, 3 * WIDTH)
    g["query"], g["key"], g["value"] = np.split(x.reshape(-1, WIDTH).T @ dall, 3, axis=1)
    dx = (dall @ np.concatenate([w["query"], w["key"], w["value"]], 1).T).reshape(x.shape)
    dx[:, CONTEXT:] += dboth[..., :WIDTH]
    dx *= real[..., None]
    g["embed"] = np.bincount((inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel(), dx.ravel(), INPUTS * WIDTH).astype(np.float32).reshape(INPUTS, WIDTH)
    g["place"] = dx.sum(0)
    return g


def train(w: dict, classes: Classes, before: np.ndarray, ids: np.ndarray, row_at: np.ndarray, rate: float = 0.02, at_once: int = 32) -> dict[str, np.ndarray]:
    """One pass over all windows of some texts by Adam; returns the new weights."""
    place, valid = windows(row_at)
    order = np.random.default_rng(len(place)).permutation(len(place))
    place, valid = np.clip(place, 0, max(0, ids.size - 1))[order], valid[order]
    inputs, target = classes.input[before], classes.of[ids]
    values = flat(w)
    w = unflat(values)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    steps = -(-len(place) // at_once)
    for t in range(steps):
        own = place[t * at_once : (t + 1) * at_once]
        d = flat(gradient(w, inputs[own], valid[t * at_once : (t + 1) * at_once], target[own])).astype(np.float32, copy=False)
        now = rate * (1 - 0.9 * t / steps)
        mean += np.float32(0.1) * (d - mean)
        square += np.float32(0.01) * (d * d - square)
        values -= np.float32(now / (1 - 0.9 ** (t + 1))) * mean / (np.sqrt(square * np.float32(1 / (1 - 0.99 ** (t + 1)))) + np.float32(1e-6))
    return w
