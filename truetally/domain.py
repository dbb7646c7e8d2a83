"""Business constants and validation thresholds."""

from datetime import datetime

# Marketing channels and their default ids in a new warehouse.
CHANNEL_IDS = {"Google Ads": 1, "Meta Ads": 2, "Email": 3, "Organic": 4}
CHANNEL_NAMES = tuple(CHANNEL_IDS)

# Channels that can have ad spend.
PAID_CHANNEL_NAMES = ("Google Ads", "Meta Ads")

# Metrics on which the ad platforms raise alerts.
ALERT_METRICS = ("ROAS", "CPA", "CTR", "Conversion Rate")

# Nothing was sold or advertised before this time.
MIN_VALID_TIMESTAMP = datetime(2020, 1, 1)

# Revenue more than this many standard deviations above the mean is an outlier.
OUTLIER_STDDEVS = 3

# Orders at most this many seconds apart may be duplicate submissions of the same checkout.
RESUBMISSION_SECONDS = 600
