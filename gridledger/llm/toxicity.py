"""Toxicity scores from weak supervision: many rough voters, a label model and a linear classifier.

Lexicons and patterns vote on each text of a bounded sample of annotated rows, and words that
stand out in texts annotated as toxic form further lexicons. A generative label model learns
how reliable each voter is and which voters repeat each other, from their votes alone. Its posterior
labels, not the annotations, train a linear classifier that scores every text.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tables import cut, free_name, read, small

# At most about this many annotated rows are used for learning (chosen by a hash of the id).
SAMPLE_ROWS = 12_000
# Words kept as signs of toxicity, and the lexicons they are dealt to.
MINED_WORDS = 1_000
MINED_LEXICONS = 6

# Plain-language word lists, each one voter.
LEXICONS = {
    "insult": "idiot idiots moron morons loser losers clown clowns scum imbecile fool fools jerk jerks creep creeps "
              "dumbass halfwit dimwit coward cowards pig pigs vermin degenerate freak freaks",
    "belittling": "pathetic worthless disgusting stupid trash garbage useless dumb ugly filthy brainless revolting "
                  "despicable vile repulsive hopeless laughable",
    "profanity": "fuck fucking fucker shit shitty bullshit bitch bitches bastard bastards asshole assholes crap damn "
                 "dickhead prick wanker slut whore",
    "threat": "kill murder strangle exterminate annihilate lynch shoot stab",
    "german": "arschloch dummkopf trottel scheisse scheiße schlampe hurensohn wichser idioten abschaum drecksau",
    "french": "connard connasse salope merde crétin abruti imbécile ordure putain enculé raclure",
    "spanish": "idiota imbécil estúpido estúpida mierda cabrón puta gilipollas basura pendejo escoria asqueroso",
}
# Each pattern is one voter; they see the text in lower case.
PATTERNS = {
    "aimed": r"\b(?:you|your|u) (?:are |re )?(?:an? |such an? |all )?(?:idiot|moron|loser|clown|pathetic|stupid|trash)",
    "get_lost": r"\b(?:shut up|go to hell|drop dead|get lost|nobody likes you)\b",
    "masked": r"\b[a-z]{1,3}[*@#$]{2,}[a-z]{1,3}\b",
    "shouted": r"!{3,}",
}
# Words are letters with the marks that scripts such as Devanagari put on them.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c)[0] == "M")
_LETTERS = re.compile(rf"[^\W\d_]+(?:[{_MARKS}]+[^\W\d_]*)*")
_STEM = 5


def signs_of(low: str) -> set:
    """The words of a text in lower case, and the openings of longer ones written ``opening*``."""
    words = set(_LETTERS.findall(low))
    return words | {w[:_STEM] + "*" for w in words if len(w) > _STEM}


@dataclass
class Classifier:
    """Weights of a linear model over voters and signal words."""

    lexicons: list[frozenset] = field(default_factory=list)
    patterns: list[str] = field(default_factory=list)
    voter_weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    word_weights: dict = field(default_factory=dict)
    intercept: float = 0.0

    def scores(self, texts) -> np.ndarray:
        patterns = [re.compile(p) for p in self.patterns]
        out = np.full(len(texts), self.intercept)
        for i, text in enumerate(texts):
            low = (text or "").lower()
            words = signs_of(low)
            out[i] += self.voter_weights @ votes(low, words, self.lexicons, patterns)
            out[i] += sum(self.word_weights[w] for w in words & self.word_weights.keys())
        return 1 / (1 + np.exp(-out))


def votes(low: str, words: set, lexicons, patterns) -> np.ndarray:
    """One 0 or 1 per voter for a text in lower case and its set of words."""
    return np.array([not words.isdisjoint(x) for x in lexicons]
                    + [p.search(low) is not None for p in patterns], float)


def label_model(ballots: np.ndarray, annotated: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability that each row is toxic, from a table of 0/1 votes.

    Expectation maximisation over a hidden label. Each voter has its own rates given the
    label, and one other voter it may follow: the pairs are the strongest tree of
    correlations that the label leaves unexplained, so voters that repeat each other don't
    count twice. The 0/1 annotation is the first guess only. It ties the hidden label to toxicity and
    not to some other trait that the voters share; from then on the votes alone decide.
    """
    rows, n = ballots.shape
    posterior = np.where(annotated > 0, 0.9, 0.1)
    parent = np.full(n, -1)
    for step in range(rounds):
        weight = np.stack([1 - posterior, posterior])
        if step in (1, 5, 10, 15):
            parent = _dependence_tree(ballots, weight)
        prior = (weight.sum(1) + 1) / (rows + 2)
        log_odds = np.repeat(np.log(prior)[:, None], rows, axis=1)
        for j in range(n):
            context = ballots[:, parent[j]] if parent[j] >= 0 else np.zeros(rows)
            for y in (0, 1):
                for value in (0, 1):
                    here = context == value
                    w = weight[y, here]
                    rate = (w @ ballots[here, j] + 0.1) / (w.sum() + 0.2)
                    log_odds[y, here] += np.where(ballots[here, j] > 0, np.log(rate), np.log1p(-rate))
        posterior = 1 / (1 + np.exp(np.clip(log_odds[0] - log_odds[1], -50, 50)))
    return posterior


def _dependence_tree(ballots: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each voter the one it follows (-1: none), by mutual information given the label."""
    n = ballots.shape[1]
    info = np.zeros((n, n))
    for w in weight:
        total = w.sum() + 1e-9
        both = (ballots * w[:, None]).T @ ballots / total
        p = np.diag(both)
        for x, y, joint in ((p, p, both), (p, 1 - p, p[:, None] - both), (1 - p, p, p[None, :] - both),
                            (1 - p, 1 - p, 1 - p[:, None] - p[None, :] + both)):
            joint = np.maximum(joint, 1e-12)
            info += total * joint * np.log(joint / np.maximum(np.outer(x, y), 1e-12))
    np.fill_diagonal(info, 0)
    parent, inside = np.full(n, -1), np.zeros(n, bool)
    inside[:1] = True
    for _ in range(n - 1):
        gain = np.where(inside[:, None] & ~inside[None, :], info, -1)
        a, b = np.unravel_index(gain.argmax(), gain.shape)
        inside[b] = True
        if gain[a, b] > 2.0:  # weaker links are noise
            parent[b] = a
    return parent


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Ridge-penalised logistic regression on soft labels by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                               x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _signal_words(sample: DataFrame) -> list[str]:
    """Words and word openings that several toxic texts hold and hardly any other, strongest first."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{M}]+)")))
    openings = F.transform(F.filter(words, lambda w: F.length(w) > _STEM),
                           lambda w: F.concat(F.substring(w, 1, _STEM), F.lit("*")))
    seen = sample.select("toxic", F.explode(F.array_distinct(F.concat(words, openings))).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    top = seen.where("bad >= 3 and bad >= 6 * good").orderBy(F.desc(F.expr("bad - 6 * good")), "word")
    return [r.word for r in top.limit(MINED_WORDS).collect()]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Learn a classifier from the annotated rows, of which about ``sample_rows`` at most are used.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; nulls are skipped). Without any
    annotated text the fixed lexicons alone decide.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(f"pmod(xxhash64(doc_id, 7), 1000000) < {int(share * 1_000_000)}")
    sample = cut(docs.select("doc_id", "text").where("text is not null")
                 .join(small(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    mined = _signal_words(sample)
    lexicons = [frozenset(x.split()) for x in LEXICONS.values()]
    lexicons += [frozenset(mined[k::MINED_LEXICONS]) for k in range(MINED_LEXICONS)]
    patterns = list(PATTERNS.values())

    def ballots(batches):
        place, compiled = {w: i for i, w in enumerate(mined)}, [re.compile(p) for p in patterns]
        for batch in batches:
            cast, hits = [], []
            for text in batch.column(0):
                low = text.as_py().lower()
                words = signs_of(low)
                cast.append(votes(low, words, lexicons, compiled))
                hits.append([place[w] for w in words & place.keys()])
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.list_(pa.float64())), pa.array(hits, pa.list_(pa.int32())),
                                              batch.column(1)], ["votes", "hits", "toxic"])

    rows = sample.mapInArrow(ballots, "votes array<double>, hits array<int>, toxic int").toPandas()
    if rows.empty:
        known_lists = np.array([4.0] * len(LEXICONS) + [0.0] * (MINED_LEXICONS + len(patterns)))
        return Classifier(lexicons, patterns, known_lists, {}, -2.0)
    cast, toxic = np.stack(rows["votes"]), rows["toxic"].to_numpy(float)
    target = label_model(cast, toxic)
    words = np.zeros((len(rows), len(mined)))
    for i, at in enumerate(rows["hits"]):
        words[i, at] = 1
    w = fit_linear(np.hstack([cast, words]), target)
    n = cast.shape[1]
    return Classifier(lexicons, patterns, w[:n], dict(zip(mined, w[n:-1])), float(w[-1]))


def with_score(docs: DataFrame, model: Classifier, column: str, text_col: str = "text") -> DataFrame:
    """The rows with the toxicity score of their whole text; null and empty texts get the score of no signs."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return docs.withColumn(column, score(F.col(text_col)))


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the annotated ids is held out from learning."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    scored = with_score(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that score under 0.5, learned from all annotations of the data folder."""
    score = free_name(docs, "toxicity")
    model = fit(docs, read(spark, data_dir, "labels"))
    return with_score(docs, model, score).where(F.col(score) < 0.5).drop(score)
