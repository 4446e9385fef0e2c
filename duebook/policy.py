"""Default business parameters for jobs and reports."""

import re
from dataclasses import dataclass
from datetime import date

from duebook.days import month_starts


@dataclass(frozen=True, order=True)
class LabelDefinition:
    """A loan is bad if it is at least ``dpd`` days past due at month on book ``mob``."""

    dpd: int
    mob: int

    @property
    def name(self) -> str:
        """The identifier stored with each label, such as ``30dpd_6mob``."""
        return f"{self.dpd}dpd_{self.mob}mob"

    @classmethod
    def parse(cls, name: str) -> "LabelDefinition":
        """Parse a definition from its :attr:`name`."""
        match = re.fullmatch(r"(-?\d+)dpd_(-?\d+)mob", name, re.ASCII)
        if not match:
            raise ValueError(
                f"{name!r} is not a label definition written like 30dpd_6mob"
            )
        return cls(*map(int, match.groups()))


# Minimum days past due for a row to count as bad, and the label that uses this threshold.
BAD_DPD = 30
STANDARD_LABEL = LabelDefinition(dpd=BAD_DPD, mob=6)

# Monthly snapshot dates covered by the standard backfill.
BACKFILL_DATES = month_starts(date(2023, 1, 1), date(2024, 12, 1))

# Loans originated before the cutoff have had time to reach the final installment.
COHORT_CUTOFF = date(2024, 1, 1)
FINAL_INSTALLMENT = 10

# Materiality threshold: smaller amounts are floating-point or fee residuals, not money owed.
MIN_AMOUNT = 1.0

# Undeclared source columns that are numeric. All other undeclared columns remain strings.
NUMERIC_EXTRAS = ("late_fee_amt",)

# Optional source column that identifies the servicing branch.
BRANCH_COLUMN = "branch_code"
