"""PII detection using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. For each PII
kind, expectation-maximisation estimates every labeler's vote distribution on PII and non-PII spans. The resulting soft
labels train a logistic regression classifier, which also uses the span's kind and shape and makes the final prediction.

Texts and spans are processed row by row using only Spark SQL expressions. Both models are fitted on corpus-wide counts
of each combination of votes and shape features, a table whose size is independent of the corpus size.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions import sql
from caseload.llm.personal_kinds import PII_KINDS, LABELERS, PiiKind
from caseload.operators.staging import checkpoint_table

_CONTEXT_CHARS = 40
_SUM_BLOCK_SIZE = 256
# Prior pseudo-counts: each labeler starts with 17 of 20 votes correct. This also determines which latent class is PII.
_PRIOR_RIGHT = 17
_PRIOR_WRONG = 3
_PRIOR_ABSTAINED = 20
_RIDGE_PENALTY = 1.0
_TOLERANCE = 1e-7

# Boolean features describing the shape of a candidate.
_SHAPE_FEATURES = (
    "length(found) < 8",
    "length(found) > 24",
    "found RLIKE '[ -]'",
    "found = upper(found)",
)
# The classifier's feature vector for a candidate ``span``; the votes come first.
_FEATURES_SQL = f"concat(span.votes, span.shape, transform(sequence(0, {len(PII_KINDS) - 1}), kind -> int(kind = span.kind)))"


@dataclass(frozen=True)
class LabelModel:
    """Expected vote counts, indexed by class (non-PII, PII), labeler and vote (negative, abstain, positive)."""

    tallies: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """The probability of each vote given the class."""
        return self._with_prior / self._with_prior.sum(axis=2, keepdims=True)

    @property
    def sensitivity(self) -> np.ndarray:
        """Each labeler's probability of voting positive on a PII span."""
        return self.rates[1, :, 2]

    @property
    def specificity(self) -> np.ndarray:
        """Each labeler's probability of voting negative or abstaining on a non-PII span."""
        return 1 - self.rates[0, :, 2]

    @property
    def accuracy(self) -> np.ndarray:
        """Each labeler's accuracy, excluding abstentions."""
        vote_counts = self._with_prior[:, :, ::2]
        return (vote_counts[0, :, 0] + vote_counts[1, :, 1]) / vote_counts.sum(
            axis=(0, 2)
        )

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of PII for each row of votes."""
        n_non_pii, n_pii = self._with_prior[:, 0].sum(axis=1)
        log_ratios = np.log(self.rates[1] / self.rates[0])[
            np.arange(votes.shape[1]), votes.astype(int) + 1
        ]
        return _sigmoid(np.log(n_pii / n_non_pii) + log_ratios.sum(axis=1))

    @property
    def _with_prior(self) -> np.ndarray:
        pii_prior = np.array([[_PRIOR_WRONG, _PRIOR_ABSTAINED, _PRIOR_RIGHT]])
        return self.tallies + [pii_prior[:, ::-1], pii_prior]


@dataclass(frozen=True)
class SpanModel:
    """A label model for each PII kind (``labelers``) and the classifier's feature ``weights``."""

    labelers: dict[str, LabelModel]
    weights: tuple[float, ...]

    @property
    def reliabilities(self) -> dict[str, float]:
        """Each labeler's accuracy, pooled across all PII kinds."""
        pooled = LabelModel(sum(model.tallies for model in self.labelers.values()))
        return dict(zip(LABELERS, pooled.accuracy.tolist()))

    @classmethod
    def fit(cls, candidates: DataFrame) -> Self:
        """Fit on the full output of ``find_candidate_spans``. With no candidates, all votes are weighted equally."""
        spans = candidates.selectExpr("explode(candidates) AS span")
        count_rows = sorted(
            spans.groupBy(F.expr(_FEATURES_SQL), "span.certain").count().collect()
        )
        n_features = len(LABELERS) + len(_SHAPE_FEATURES) + len(PII_KINDS)
        features = np.array([row[0] for row in count_rows], float).reshape(
            -1, n_features
        )
        is_certain = np.array([row[1] for row in count_rows], bool)
        counts = np.array([row[2] for row in count_rows], float)

        votes = features[:, : len(LABELERS)]
        kind_masks = features[:, -len(PII_KINDS) :].T > 0
        labeler_votes = dict(zip(LABELERS, votes.T))
        # A failed checksum or range check is as conclusive as a passed one, unless a context cue supports the candidate.
        known_labels = is_certain.astype(int) - (
            (labeler_votes["regex_validity"] < 0) & (labeler_votes["context_cue"] == 0)
        )
        label_models = {}
        pii_probs = np.zeros(len(counts))
        for kind, mask in zip(PII_KINDS, kind_masks):
            label_models[kind.name], pii_probs[mask] = fit_label_model(
                votes[mask], counts[mask], known_labels[mask]
            )

        train_mask = ~is_certain & (votes > 0).any(axis=1)
        prior_weights = np.log(_PRIOR_RIGHT / _PRIOR_WRONG) * (
            np.arange(n_features) < len(LABELERS)
        )
        weights = _fit_logistic_regression(
            features[train_mask],
            pii_probs[train_mask],
            counts[train_mask],
            prior_weights,
        )
        return cls(label_models, tuple(weights.tolist()))

    def decide(self, candidates: DataFrame, threshold: float = 0.65) -> DataFrame:
        """Return ``doc_id`` and ``spans``: the certain candidates and those with a probability of at least ``threshold``.

        A candidate needs at least one positive vote, however common its kind is. Spans are sorted by start and kind.
        A span that is not certain is dropped if it overlaps the previous span, or the next span if that one is certain.
        """
        weights = sql.array(map(sql.number, self.weights), "double")
        margin = f"aggregate(zip_with({_FEATURES_SQL}, {weights}, (x, w) -> x * w), 0D, (total, term) -> total + term)"
        with_positive_vote = (
            "sort_array(filter(candidates, span -> array_contains(span.votes, 1)))"
        )
        scored = f"""transform({with_positive_vote}, span -> named_struct(
            'kind', {sql.string_array(kind.name for kind in PII_KINDS)}[span.kind], 'start', span.start, 'end', span.end,
            'certain', span.certain, 'probability', IF(span.certain, 1, 1 / (1 + exp(-{margin})))))"""
        accepted = (
            f"filter({scored}, span -> span.probability >= {sql.number(threshold)})"
        )
        overlap_filter = """filter(accepted, (span, i) -> span.certain OR NOT coalesce(
            get(accepted, i - 1).end > span.start
            OR get(accepted, i + 1).certain AND get(accepted, i + 1).start < span.end, false))"""
        return candidates.selectExpr(
            "doc_id", f"{_let_sql('accepted', accepted, overlap_filter)} AS spans"
        )


class PiiDetectionResult(NamedTuple):
    """The detected spans of each document and the fitted model that selected them."""

    spans: DataFrame
    model: SpanModel


def find_personal_data(docs: DataFrame) -> PiiDetectionResult:
    """Fit a model on the documents and detect their PII, producing ``doc_id`` and ``spans`` for each row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``. It is
    ``certain`` if it is a valid email address, IP address, card number or international phone number. Null and empty
    texts have no spans. Duplicate rows each count during fitting and each get a result. Texts may be of any length.
    """
    candidates = checkpoint_table(find_candidate_spans(docs))
    model = SpanModel.fit(candidates)
    return PiiDetectionResult(model.decide(candidates), model)


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``candidates``, with their labeler votes, for each row."""
    exprs_by_prefilter = {}
    for kind_index, kind in enumerate(PII_KINDS):
        exprs_by_prefilter.setdefault(kind.sign, []).append(
            _candidates_sql(kind_index, kind)
        )
    guarded_exprs = [
        f"IF(text RLIKE {sql.text(prefilter or '')}, concat({', '.join(exprs)}), array())"
        for prefilter, exprs in exprs_by_prefilter.items()
    ]
    return docs.selectExpr(
        "doc_id", f"concat({', '.join(guarded_exprs)}) AS candidates"
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, known_labels: np.ndarray
) -> tuple[LabelModel, np.ndarray]:
    """Run expectation-maximisation on count-weighted vote rows. Return the label model and each row's PII probability.

    ``known_labels`` is 1 for known PII, -1 for known non-PII and 0 for unlabeled rows.
    """
    one_hot = votes[:, :, None] == [-1, 0, 1]
    model = LabelModel(np.zeros((2, votes.shape[1], 3)))
    prev_probs = np.inf
    while True:
        pii_probs = np.where(
            known_labels != 0, known_labels > 0, model.probabilities(votes)
        )
        if np.all(np.abs(pii_probs - prev_probs) < _TOLERANCE):
            return model, pii_probs
        model = LabelModel(
            np.tensordot(counts * [1 - pii_probs, pii_probs], one_hot, 1)
        )
        prev_probs = pii_probs


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise cross-entropy on soft targets using damped Newton steps, with L2 regularisation towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return counts @ (
            np.logaddexp(0, margins) - targets * margins
        ) + _RIDGE_PENALTY / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE_PENALTY * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < _TOLERANCE:
                return weights
        weights = weights - step


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _candidates_sql(kind_index: int, kind: PiiKind) -> str:
    """Build the SQL that extracts the candidate spans of one PII kind.

    Splitting on the same pattern yields the gaps between matches, which provide each match's context and, through
    their lengths, its offset.
    """
    pattern = sql.text(kind.pattern)
    span = sql.named_struct(
        {
            "start": "ends[i] - length(found)",
            "kind": str(kind_index),
            "end": "ends[i]",
            "certain": kind.valid if kind.certain else "false",
            "votes": sql.array((labeler(kind) for labeler in LABELERS.values()), "int"),
            "shape": sql.array(_SHAPE_FEATURES, "int"),
        }
    )
    span = _let_sql("lead", f"lower(right(gaps[i], {_CONTEXT_CHARS}))", span)
    span = _let_sql("trail", f"lower(left(gaps[i + 1], {_CONTEXT_CHARS}))", span)
    ends = _prefix_sums_sql(
        "transform(matches, (found, i) -> length(gaps[i]) + length(found))"
    )
    spans = _let_sql(
        "gaps",
        f"split(text, {pattern})",
        _let_sql("ends", ends, f"transform(matches, (found, i) -> {span})"),
    )
    return _let_sql(
        "matches",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"IF(size(matches) = 0, array(), {spans})",
    )


def _prefix_sums_sql(array_expr: str) -> str:
    """Build the SQL for the prefix sums of an array.

    Appending to an array copies it, so long arrays are summed in blocks, each offset by the total of the earlier blocks.
    """

    def scan_sql(values: str, initial: str) -> str:
        return f"aggregate({values}, array({initial}), (sums, n) -> array_append(sums, element_at(sums, -1) + n))"

    blocks = f"transform(sequence(1, size(numbers), {_SUM_BLOCK_SIZE}), at -> slice(numbers, at, {_SUM_BLOCK_SIZE}))"
    block_offsets = scan_sql(
        "transform(blocks, block -> aggregate(block, 0, (total, n) -> total + n))", "0"
    )
    sums = f"flatten(transform(blocks, (block, b) -> slice({scan_sql('block', 'carried[b]')}, 2, {_SUM_BLOCK_SIZE})))"
    return _let_sql(
        "numbers",
        array_expr,
        _let_sql("blocks", blocks, _let_sql("carried", block_offsets, sums)),
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so that it is evaluated only once, however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"
