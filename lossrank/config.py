"""Column roles and run parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RankConfig:
    """Roles of loan-book columns and the parameters of a ranking run.

    Column names are exact and case-sensitive.  Every column that has no role
    below becomes a model feature.
    """

    status_col: str = "LoanStatus"
    # Statuses that count as a default, and the one that counts as repaid.
    bad_statuses: tuple[str, ...] = ("Chargedoff", "Defaulted")
    good_statuses: tuple[str, ...] = ("Completed",)
    # Exposure comes from the first of these columns that exists in the table.
    exposure_cols: tuple[str, ...] = ("PlatformPrincipalBorrowed", "LoanOriginalAmount")
    loss_col: str = "LP_NetPrincipalLoss"
    date_col: str = "ListingCreationDate"
    key_col: str = "ListingKey"
    id_cols: tuple[str, ...] = ("ListingKey", "ListingNumber", "LoanKey", "LoanNumber", "MemberKey")
    # Columns known only after the outcome, never features.
    leakage_exact: tuple[str, ...] = ("ClosedDate", "EstimatedLoss", "PlatformPrincipalOutstanding")
    leakage_prefixes: tuple[str, ...] = ("LP_",)
    # Servicing state at the snapshot date; features only in snapshot mode.
    snapshot_fields: tuple[str, ...] = (
        "LoanCurrentDaysDelinquent",
        "AmountDelinquent",
        "CurrentDelinquencies",
    )
    # Derived label columns, never features.
    label_cols: tuple[str, ...] = ("y_pd", "y_lgd", "y_el", "loss", "ead")
    # Grade used by the stand-in scorer and the per-grade reports.
    grade_cols: tuple[str, ...] = ("PlatformRating", "CreditGrade")

    test_size: float = 0.2
    k: int = 500
    include_snapshot: bool = False
    calibrate: bool = False
    default_lgd: float = 0.45
    seed: int = 42
    min_dated_rows: int = 200
    min_side_rows: int = 100
    calibration_folds: int = 3
    # Logistic regression solver settings (the objective itself is fixed).
    max_iter: int = 1000
    tol: float = 1e-12

    @property
    def resolved_statuses(self) -> tuple[str, ...]:
        return self.bad_statuses + self.good_statuses

    def with_(self, **changes) -> "RankConfig":
        return replace(self, **changes)


DEFAULT = RankConfig()
