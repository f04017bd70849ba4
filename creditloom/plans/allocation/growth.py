"""Default limits for the growth plan, which allows profitable cells to double their exposure."""

from pyspark.sql import DataFrame

from creditloom.plans.allocation.cube import exposure_by_region
from creditloom.plans.allocation.rules import Limits

# The risk ceiling, each region's quota as a share of its exposure, and each segment's quota as a share of capital.
BASE_RISK_LIMIT_PCT = 8
REGION_SHARE = 0.6
SEGMENT_SHARES = {"A": 0.4, "B": 0.35, "C": 0.2}
OTHER_SEGMENT_SHARE = 0.03


def growth_limits(cube: DataFrame) -> Limits:
    """Build limits from the growth plan's quotas, using half the total exposure as capital."""
    region_exposures = exposure_by_region(cube)
    capital = sum(region_exposures.values()) / 2
    return Limits(
        capital,
        regional_quota=0.0,
        risk_ceiling=BASE_RISK_LIMIT_PCT / 100,
        segment_quota=OTHER_SEGMENT_SHARE * capital,
        region_quotas={
            region: REGION_SHARE * exposure
            for region, exposure in region_exposures.items()
        },
        segment_quotas={
            segment: share * capital for segment, share in SEGMENT_SHARES.items()
        },
        growth=2.0,
    )
