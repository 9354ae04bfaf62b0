"""The thresholds that define the cohort, drug exposure, onsets and labels."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Settings:
    """Extraction thresholds. All bounds are inclusive.

    Attributes:
        min_stay_hours: Minimum ICU length of stay for the cohort.
        min_age: Minimum age at hospital admission.
        max_age: Maximum age at hospital admission.
        order_lookback_hours: How long before ICU admission a drug order may start and still be included.
        sofa_before_hours: How long before the suspected infection time the SOFA score may be recorded.
        sofa_after_hours: How long after the suspected infection time the SOFA score may be recorded.
        warmup_hours: Period after ICU admission in which onsets and positive labels are excluded.
        lead_hours: How long before an onset the label turns positive.
    """

    min_stay_hours: float = 8
    min_age: int = 18
    max_age: int = 89
    order_lookback_hours: float = 24
    sofa_before_hours: float = 24
    sofa_after_hours: float = 12
    warmup_hours: float = 4
    lead_hours: float = 6

    def __post_init__(self) -> None:
        for field in fields(self):
            if getattr(self, field.name) < 0:
                raise ValueError(f"{field.name} must not be negative")
        if self.min_age > self.max_age:
            raise ValueError("min_age must not exceed max_age")

    def values(self, *names: str) -> tuple[float, ...]:
        """Return the named thresholds (all by default) as floats, so that 8 and 8.0 have the same representation."""
        return tuple(
            float(getattr(self, name))
            for name in names or [field.name for field in fields(self)]
        )


DEFAULT_SETTINGS = Settings()

# A broader study design: a wider age range, longer stays, a wider onset window and a longer lead time.
BROAD_STUDY = Settings(
    min_stay_hours=12,
    min_age=16,
    max_age=99,
    sofa_before_hours=48,
    sofa_after_hours=24,
    warmup_hours=6,
    lead_hours=12,
)
