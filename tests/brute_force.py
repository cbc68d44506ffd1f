"""Row-by-row NumPy reference implementations for verifying the distributed linear models."""

import numpy as np
import pandas as pd

from floorsmith.schema import CONTEXT_KEY, FEATURES

# Weights keyed by (floor, feature, code).
Weights = dict[tuple[float, str, int], float]


def active_terms(row: dict, features=FEATURES) -> list[tuple[str, int]]:
    return [
        ("intercept", 0),
        *[(name, row[name]) for name in features if row[name] != -1],
    ]


def with_probability(rows: pd.DataFrame) -> pd.DataFrame:
    floor_counts = rows.groupby([*CONTEXT_KEY, "upr"])["cost"].transform("size")
    return rows.assign(
        action_probability=floor_counts
        / rows.groupby(CONTEXT_KEY)["cost"].transform("size")
    )


def fit(
    rows: pd.DataFrame,
    penalty: float = 1.0,
    features=FEATURES,
    max_importance: float = np.inf,
    start: Weights | None = None,
) -> Weights:
    """Fit a ridge regression per floor, regularizing all weights toward ``start`` if given."""
    weights = dict(start or {})
    for upr, floor_rows in rows.groupby("upr"):
        terms_by_row = [
            active_terms(row, features) for row in floor_rows.to_dict("records")
        ]
        terms = sorted(set().union(*terms_by_row))
        design_matrix = np.array(
            [[term in row for term in terms] for row in terms_by_row], float
        )
        prior = np.array([weights.get((upr, *term), 0.0) for term in terms])
        is_penalised = [start is not None or name != "intercept" for name, _ in terms]
        scale = np.sqrt(
            np.minimum(1 / floor_rows["action_probability"].to_numpy(), max_importance)
        )
        delta = np.linalg.lstsq(
            np.vstack(
                [
                    design_matrix * scale[:, None],
                    np.diag(is_penalised) * np.sqrt(penalty),
                ]
            ),
            np.concatenate(
                [
                    (floor_rows["cost"] - design_matrix @ prior) * scale,
                    np.zeros(len(terms)),
                ]
            ),
        )[0]
        weights.update(
            {(upr, *term): value for term, value in zip(terms, prior + delta)}
        )
    return weights


def predict(rows: pd.DataFrame, weights: Weights, features=FEATURES) -> np.ndarray:
    """Predict the cost of each row at its ``upr`` floor."""
    return np.array(
        [
            sum(
                weights.get((row["upr"], *term), 0.0)
                for term in active_terms(row, features)
            )
            for row in rows.to_dict("records")
        ]
    )


def select_best_floors(
    rows: pd.DataFrame, weights: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lowest-cost floor and its predicted cost. Ties go to the lower floor."""
    floors = np.array(sorted({upr for upr, _, _ in weights}))
    costs = np.array([predict(rows.assign(upr=upr), weights) for upr in floors]).round(
        9
    )
    return floors[costs.argmin(axis=0)], costs.min(axis=0)


def weights_to_dict(weights_df: pd.DataFrame) -> Weights:
    finite_df = weights_df[np.isfinite(weights_df["weight"])]
    return {
        (row.upr, row.feature, row.code): row.weight for row in finite_df.itertuples()
    }


def aggregate_pools(rows: pd.DataFrame) -> pd.DataFrame:
    """Count ``examples`` per floor and combination of feature codes."""
    return rows.groupby(["upr", *FEATURES]).size().rename("examples").reset_index()
