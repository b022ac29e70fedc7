"""Quotas, batch sizes and rate limits for a collection run and the services it calls."""

# Maximum users per city. Also the denominator of a profile's ``fixed_mean``.
CITY_QUOTA = 1000

# Each run processes a city's roster in six batches of 150 users.
BATCH_SIZE = 150
BATCHES_PER_RUN = 6

# Each user is scored on two timeline pages of 200 statuses.
PAGE_SIZE = 200
PAGES_PER_USER = 2
MAX_STATUSES_PER_USER = PAGE_SIZE * PAGES_PER_USER

# The timeline service allows 300 calls per app per 15-minute window. Batches are 915 seconds apart.
RATE_LIMIT = 300
RATE_WINDOW_SECONDS = 900
BATCH_PAUSE_SECONDS = 915
