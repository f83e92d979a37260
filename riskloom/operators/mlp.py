"""A class-weighted multilayer network trained data-parallel on Spark.

Each epoch the current weights and optimizer state are broadcast; every
partition of the prepared training table runs seeded mini-batch steps over
its own rows in NumPy (``mapInPandas``), and the resulting weights, optimizer
moments and batch-norm statistics are averaged by row count (model
averaging).  Tasks average fixed-size parameter chunks until few models are
left, so the Spark driver gets a bounded number of them and training rows
never leave their tasks.  With one partition this is ordinary sequential
training.

Layers: linear, optional batch norm, activation (ReLU, LeakyReLU or exact
GELU), dropout, and a final linear layer giving one logit.  Loss: the
class-weighted binary cross-entropy averaged over rows.  Optimizers: Adam,
AdamW (decoupled decay) or SGD with momentum 0.9; gradients are clipped to
global norm 1.  Learning rate halves after a plateau of validation loss and
training stops early on a patience rule, keeping the best epoch.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import ship_package

CHUNK = 8192
BN_EPS = 1e-5
BN_MOMENTUM = 0.1
LEAKY_SLOPE = 0.01
# Weights and moments nearer to 0 than this are set to 0 every ``FLUSH_STEPS`` steps.  Those of unused units would
# decay into subnormal numbers, with which processors calculate many times slower; no logit notices them.
TINY = np.array([1e-12, 1e-20, 1e-30], dtype=np.float32)
FLUSH_STEPS = 64
#: Decayed sums of gradients and of their squares, as multiples of Adam's two moments.
ADAM_SUMS = (10.0, 1000.0)


@dataclass
class MLPConfig:
    """Network and training settings; defaults are a stable variant of the shipped setup."""

    hidden: tuple = (256, 128, 64)
    activation: str = "relu"
    dropout: float = 0.5
    batch_norm: bool = False
    optimizer: str = "adam"
    learning_rate: float = 1e-3
    weight_decay: float = 5e-4
    batch_size: int = 24
    epochs: int = 80
    patience: int = 15
    seed: int = 42
    min_delta: float = 1e-4
    plateau_patience: int = 2
    plateau_factor: float = 0.5
    plateau_threshold: float = 1e-4
    run_name: str = "mlp"

    def params(self) -> dict[str, str]:
        d = asdict(self)
        d["hidden_layers"] = "[" + ", ".join(str(h) for h in self.hidden) + "]"
        d.pop("hidden")
        d["early_stopping_patience"] = d.pop("patience")
        return {k: str(v) for k, v in d.items()}


# ---------------------------------------------------------------- parameters


@dataclass
class Layout:
    """Names and shapes of every array of the model state, in a fixed order."""

    shapes: list[tuple[str, tuple[int, ...]]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return sum(int(np.prod(s)) for _, s in self.shapes)

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, i = {}, 0
        for name, shape in self.shapes:
            k = int(np.prod(shape))
            out[name] = flat[i:i + k].reshape(shape)
            i += k
        return out

    def join(self, arrays: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([arrays[name].ravel() for name, _ in self.shapes])


def layer_widths(n_in: int, cfg: MLPConfig) -> list[int]:
    return [n_in, *cfg.hidden, 1]


def param_layout(n_in: int, cfg: MLPConfig) -> Layout:
    w = layer_widths(n_in, cfg)
    shapes = []
    for i in range(len(w) - 1):
        shapes += [(f"W{i}", (w[i + 1], w[i])), (f"b{i}", (w[i + 1],))]
        if cfg.batch_norm and i < len(w) - 2:
            shapes += [(f"g{i}", (w[i + 1],)), (f"be{i}", (w[i + 1],))]
    return Layout(shapes)


def stats_layout(n_in: int, cfg: MLPConfig) -> Layout:
    w = layer_widths(n_in, cfg)
    shapes = []
    if cfg.batch_norm:
        for i in range(len(w) - 2):
            shapes += [(f"rm{i}", (w[i + 1],)), (f"rv{i}", (w[i + 1],))]
    return Layout(shapes)


def init_params(n_in: int, cfg: MLPConfig) -> dict[str, np.ndarray]:
    """Uniform in +-1/sqrt(fan_in) for weights and biases; batch norm starts at identity."""
    rng = np.random.default_rng(cfg.seed)
    p = {}
    for name, shape in param_layout(n_in, cfg).shapes:
        if name.startswith(("W", "b")) and not name.startswith("be"):
            i = int(name[1:])
            fan_in = layer_widths(n_in, cfg)[i]
            bound = 1.0 / math.sqrt(fan_in)
            p[name] = rng.uniform(-bound, bound, size=shape)
        elif name.startswith("g"):
            p[name] = np.ones(shape)
        else:
            p[name] = np.zeros(shape)
    return p


def init_stats(n_in: int, cfg: MLPConfig) -> dict[str, np.ndarray]:
    return {name: (np.zeros(s) if name.startswith("rm") else np.ones(s)) for name, s in stats_layout(n_in, cfg).shapes}


# ---------------------------------------------------------------- forward and backward


def _erf(x: np.ndarray) -> np.ndarray:
    # Abramowitz and Stegun 7.1.26; absolute error below 1.5e-7.
    s = np.sign(x)
    a = np.abs(x)
    t = 1.0 / (1.0 + 0.3275911 * a)
    y = 1.0 - (((((1.061405429 * t - 1.453152027) * t) + 1.421413741) * t - 0.284496736) * t + 0.254829592) * t * np.exp(-a * a)
    return s * y


def _act(a: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return np.maximum(a, 0.0)
    if kind == "leaky_relu":
        return np.where(a > 0, a, LEAKY_SLOPE * a)
    if kind == "gelu":
        return 0.5 * a * (1.0 + _erf(a / math.sqrt(2.0)))
    raise ValueError(f"unknown activation {kind!r}")


def _act_grad(a: np.ndarray, kind: str) -> np.ndarray:
    if kind == "relu":
        return (a > 0).astype(a.dtype)
    if kind == "leaky_relu":
        return np.where(a > 0, 1.0, LEAKY_SLOPE).astype(a.dtype)
    cdf = 0.5 * (1.0 + _erf(a / math.sqrt(2.0)))
    pdf = np.exp(-0.5 * a * a) / math.sqrt(2.0 * math.pi)
    return cdf + a * pdf


def forward(p: dict, stats: dict, x: np.ndarray, cfg: MLPConfig, train: bool = False,
            rng: np.random.Generator | None = None):
    """Logits ``z`` (and a cache for the backward pass when training)."""
    n_hidden = len(cfg.hidden)
    h = x
    cache = []
    new_stats = {}
    for i in range(n_hidden):
        a = h @ p[f"W{i}"].T
        a += p[f"b{i}"]
        bn = None
        if cfg.batch_norm:
            if train:
                mu = a.mean(0)
                var = a.var(0)
                inv = 1.0 / np.sqrt(var + BN_EPS)
                ahat = (a - mu) * inv
                m = a.shape[0]
                unbiased = var * m / max(m - 1, 1)
                new_stats[f"rm{i}"] = (1 - BN_MOMENTUM) * stats[f"rm{i}"] + BN_MOMENTUM * mu
                new_stats[f"rv{i}"] = (1 - BN_MOMENTUM) * stats[f"rv{i}"] + BN_MOMENTUM * unbiased
            else:
                inv = 1.0 / np.sqrt(stats[f"rv{i}"] + BN_EPS)
                ahat = (a - stats[f"rm{i}"]) * inv
            bn = (ahat, inv)
            a2 = p[f"g{i}"] * ahat + p[f"be{i}"]
        else:
            a2 = a
        out = _act(a2, cfg.activation)
        mask = None
        if train and cfg.dropout > 0:
            # A unit stays if its 16 random bits are below this bound, so four units share one random number.
            bound = max(1, round((1.0 - cfg.dropout) * 65536))
            drawn = rng.bit_generator.random_raw(-(-out.size // 4)).view(np.uint16)[:out.size].reshape(out.shape)
            mask = (drawn < bound).astype(out.dtype)
            mask *= 65536 / bound
            out *= mask
        cache.append((h, a2, bn, mask))
        h = out
    last = n_hidden
    z = (h @ p[f"W{last}"].T + p[f"b{last}"])[:, 0]
    if train:
        return z, (cache, h), new_stats
    return z


def softplus_np(z: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))


def weighted_bce(z: np.ndarray, y: np.ndarray, w: float) -> float:
    return float(np.mean(w * y * softplus_np(-z) + (1 - y) * softplus_np(z)))


def backward(p: dict, z: np.ndarray, y: np.ndarray, w: float, cache, cfg: MLPConfig, out: dict | None = None) -> dict:
    """Gradients of the weighted mean BCE with respect to every parameter, written to the arrays of ``out`` if given."""
    layers, h_last = cache
    n = z.shape[0]
    s = 1.0 / (1.0 + np.exp(-z))
    dz = (w * y * (s - 1.0) + (1.0 - y) * s) / n
    g = out or {k: np.empty_like(a) for k, a in p.items()}
    last = len(cfg.hidden)
    np.matmul(dz[None, :], h_last, out=g[f"W{last}"])
    g[f"b{last}"][0] = dz.sum()
    dh = dz[:, None] * p[f"W{last}"]
    for i in range(last - 1, -1, -1):
        h_in, a2, bn, mask = layers[i]
        if mask is not None:
            dh *= mask
        dh *= _act_grad(a2, cfg.activation)
        if bn is not None:
            ahat, inv = bn
            np.sum(dh * ahat, axis=0, out=g[f"g{i}"])
            np.sum(dh, axis=0, out=g[f"be{i}"])
            dahat = dh * p[f"g{i}"]
            m = dahat.shape[0]
            dh = inv / m * (m * dahat - dahat.sum(0) - ahat * (dahat * ahat).sum(0))
        np.matmul(dh.T, h_in, out=g[f"W{i}"])
        np.add.reduce(dh, axis=0, out=g[f"b{i}"])
        if i > 0:
            dh = dh @ p[f"W{i}"]
    return g


def optimizer_step(p: np.ndarray, g: np.ndarray, m: np.ndarray, v: np.ndarray, spare: np.ndarray, t: int, lr: float, cfg: MLPConfig) -> None:
    """One in-place update of all parameters with clipping to global norm 1; overwrites ``g`` and ``spare``.

    For Adam ``m`` and ``v`` are plain decayed sums, ``ADAM_SUMS`` times the moments.
    """
    norm = math.sqrt(float(g @ g)) + 1e-6
    if norm > 1:
        g *= 1 / norm
    kind = cfg.optimizer.lower()
    if kind == "adamw":
        p *= 1.0 - lr * cfg.weight_decay
    elif cfg.weight_decay:
        g += np.multiply(p, cfg.weight_decay, out=spare)
    m *= 0.9
    m += g
    if kind in ("adam", "adamw"):
        v *= 0.999
        v += np.multiply(g, g, out=g)
        size = math.sqrt((1 - 0.999 ** t) * ADAM_SUMS[1])
        np.sqrt(v, out=spare)
        spare += 1e-8 * size
        np.divide(m, spare, out=spare)
        spare *= lr * size / ((1 - 0.9 ** t) * ADAM_SUMS[0])
    else:
        np.multiply(m, lr, out=spare)
    p -= spare


def train_rows(x: np.ndarray, y: np.ndarray, state: dict, cfg: MLPConfig, n_in: int, rng: np.random.Generator):
    """Seeded mini-batch epoch over one partition's rows in single precision; returns the new flat state.

    All parameters lie in one array, so an update takes a few passes over it,
    and the arrays of the layers are views of its parts.
    """
    pl, sl = param_layout(n_in, cfg), stats_layout(n_in, cfg)
    m_scale, v_scale = ADAM_SUMS if cfg.optimizer.lower() in ("adam", "adamw") else (1.0, 1.0)
    flat_p, flat_m, flat_v = (a.astype(np.float32) for a in (state["params"], state["m"] * m_scale, state["v"] * v_scale))
    flat_g, spare = np.zeros_like(flat_p), np.empty_like(flat_p)
    p, g = pl.split(flat_p), pl.split(flat_g)
    stats = sl.split(state["stats"].astype(np.float32)) if sl.shapes else {}
    x, y = x.astype(np.float32), y.astype(np.float32)
    t = int(state["t"])
    lr = float(state["lr"])
    w = float(state["pos_weight"])
    order = rng.permutation(len(y))
    x, y = x[order], y[order]
    bs = cfg.batch_size
    for start in range(0, len(y), bs):
        if start // bs % FLUSH_STEPS == 0:
            for a, tiny in zip((flat_p, flat_m, flat_v), TINY):
                a[np.abs(a) < tiny] = 0
        batch = slice(start, start + bs)
        if cfg.batch_norm and len(y[batch]) < 2:
            continue
        z, cache, new_stats = forward(p, stats, x[batch], cfg, train=True, rng=rng)
        backward(p, z, y[batch], w, cache, cfg, out=g)
        t += 1
        optimizer_step(flat_p, flat_g, flat_m, flat_v, spare, t, lr, cfg)
        stats.update(new_stats)
    flat = np.concatenate([flat_p, flat_m / np.float64(m_scale), flat_v / np.float64(v_scale), sl.join(stats) if sl.shapes else np.zeros(0)])
    return flat, t - int(state["t"])


# ---------------------------------------------------------------- Spark plumbing


# Rows (one per shard) that one task sums in the weight-averaging tree.
FAN_IN = 64
# Up to this many models are averaged on the Spark driver, without a shuffle.
DRIVER_MODELS = 16

_UPDATE_SCHEMA = "chunk int, key long, n double, steps_n double, vals array<double>"


def _sum_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Elementwise sum of at most ``FAN_IN`` row-weighted chunk vectors."""
    s = np.sum(np.stack([np.asarray(v) for v in pdf["vals"]]), axis=0)
    return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "key": [int(pdf["key"].iloc[0])],
                         "n": [float(pdf["n"].sum())], "steps_n": [float(pdf["steps_n"].sum())],
                         "vals": [s.tolist()]})


def average_updates(parts: DataFrame, keys: int, fan_in: int = FAN_IN, groups: int = 1) -> DataFrame:
    """Row-weighted averages per chunk of the shards' updates, as a tree of bounded groups.

    ``parts`` holds one row per (chunk, shard key) with ``n``-weighted
    values.  Each level groups ``fan_in`` consecutive keys, so no task ever
    holds more than ``fan_in`` vectors however many shards there are; the
    last level has at most ``groups`` groups per chunk.
    """
    level = parts
    while keys > groups:
        level = level.withColumn("key", F.floor(F.col("key") / F.lit(fan_in)).cast("long"))
        level = level.groupBy("chunk", "key").applyInPandas(_sum_group, _UPDATE_SCHEMA)
        keys = -(-keys // fan_in)
    return level.select("chunk", "n", (F.col("steps_n") / F.col("n")).alias("steps"),
                        F.transform("vals", lambda x: x / F.col("n")).alias("vals"))


def epoch_update(train: DataFrame, features: list[str], label: str, state: dict, cfg: MLPConfig, epoch: int) -> pa.Table:
    """One data-parallel epoch: per-partition training, then row-weighted averages by chunk for ``merge_update``."""
    spark = train.sparkSession
    ship_package(spark)
    n_in = len(features)
    bc = spark.sparkContext.broadcast(state)

    def run(batches):
        from pyspark import TaskContext

        frames = [b for b in batches]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        if len(pdf) == 0:
            return
        x = pdf[features].to_numpy(dtype=np.float64, na_value=0.0)
        y = pdf[label].to_numpy(dtype=np.float64)
        pid = TaskContext.get().partitionId()
        rng = np.random.default_rng([cfg.seed, epoch, pid])
        flat, steps = train_rows(x, y, bc.value, cfg, n_in, rng)
        n = float(len(y))
        chunks = range(0, len(flat), CHUNK)
        yield pd.DataFrame({
            "chunk": [c // CHUNK for c in chunks],
            "key": [pid] * len(chunks),
            "n": [n] * len(chunks),
            "steps_n": [float(steps) * n] * len(chunks),
            "vals": [flat[c:c + CHUNK] * n for c in chunks],
        })

    rows = train.select(*features, label)
    parts = rows.mapInPandas(run, _UPDATE_SCHEMA)
    updates = average_updates(parts, rows.rdd.getNumPartitions(), groups=DRIVER_MODELS).toArrow()
    bc.destroy()
    return updates


def evaluation_arrays(state: dict, n_in: int, cfg: MLPConfig) -> tuple[dict, dict]:
    """Parameters and batch-norm statistics of a state in single precision."""
    pl, sl = param_layout(n_in, cfg), stats_layout(n_in, cfg)
    return pl.split(state["params"].astype(np.float32)), sl.split(state["stats"].astype(np.float32)) if sl.shapes else {}


def logits(arrays: tuple[dict, dict], x: pd.DataFrame, cfg: MLPConfig) -> np.ndarray:
    """The network's logits in evaluation mode, computed in single precision."""
    return forward(*arrays, x.to_numpy(dtype=np.float32, na_value=0.0), cfg, train=False).astype(np.float64)


def dense_layers(params: dict, stats: dict | None, cfg: MLPConfig) -> list[tuple[np.ndarray, np.ndarray]]:
    layers = []
    for i in range(len(cfg.hidden) + 1):
        w, b = params[f"W{i}"], params[f"b{i}"]
        if cfg.batch_norm and i < len(cfg.hidden) and stats:
            inv = 1.0 / np.sqrt(stats[f"rv{i}"] + BN_EPS)
            scale = params[f"g{i}"] * inv
            w = w * scale[:, None]
            b = (b - stats[f"rm{i}"]) * scale + params[f"be{i}"]
        layers.append((w, b))
    return layers


def new_state(n_in: int, cfg: MLPConfig, pos_weight: float) -> dict:
    pl = param_layout(n_in, cfg)
    p = init_params(n_in, cfg)
    stats = init_stats(n_in, cfg)
    sl = stats_layout(n_in, cfg)
    return {"params": pl.join(p), "m": np.zeros(pl.size), "v": np.zeros(pl.size),
            "stats": sl.join(stats) if sl.shapes else np.zeros(0), "t": 0, "lr": cfg.learning_rate,
            "pos_weight": pos_weight}


def merge_update(state: dict, updates: pa.Table, n_in: int, cfg: MLPConfig) -> dict:
    """The next flat state: the row-weighted average of the few models in ``updates``, which come in chunks."""
    chunk, n, steps = (updates[c].to_numpy() for c in ("chunk", "n", "steps"))
    vals = [v.values.to_numpy() for v in updates["vals"]]
    parts = [np.flatnonzero(chunk == c) for c in np.unique(chunk)]
    flat = np.concatenate([np.average([vals[i] for i in at], axis=0, weights=n[at]) for at in parts])
    pl, sl = param_layout(n_in, cfg), stats_layout(n_in, cfg)
    k = pl.size
    out = dict(state)
    out["params"], out["m"], out["v"] = flat[:k], flat[k:2 * k], flat[2 * k:3 * k]
    out["stats"] = flat[3 * k:3 * k + sl.size] if sl.shapes else np.zeros(0)
    out["t"] = int(state["t"] + round(np.average(steps[parts[0]], weights=n[parts[0]])))
    return out
