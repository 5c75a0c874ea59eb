"""Default analysis parameters. Each can be overridden by an argument to the functions that use it."""

# Upper bounds of the low and mid price buckets.
PRICE_BUCKET_EDGES = (50.0, 300.0)

# Top-N limits for the sales report rankings and the dashboard's brand selector.
TOP_BRANDS = 30
TOP_CATEGORIES = 20
BRAND_CHOICES = 20

# Segmentation.
NUM_SEGMENTS = 5
SEED = 42
MAX_ITERATIONS = 100
SAMPLE_SIZE = 2048

# Dashboard charts.
HEAT_MAP_SIZE = 100
HISTOGRAM_BINS = 40
HISTOGRAM_FEATURE = "total_spend"

# User similarity.
NUM_NEIGHBOURS = 10
LOOKALIKE_SIMILARITY = 0.999
