"""Fixed names used in outputs; they are report values, so keep them verbatim."""

# Credit tiers by the loan's own credit score, with the lower bound of each
# tier above the first; a score on a bound belongs to the higher tier.
TIER_NAMES = ["Sub-Prime", "Near-Prime", "Prime", "Super-Prime", "Elite"]
TIER_BOUNDS = [500, 600, 700, 750]

# Customer credit grades for PD quintiles 1 (safest) to 5.
GRADES = ["AAA", "AA", "A", "BBB", "BB"]
# Grade given to a customer that has neither fresh nor stored grade.
DEFAULT_SEGMENT = 3
DEFAULT_GRADE = "A"

# Segment names and review bands by risk position 0 (safest) upwards; the
# last entry also covers every higher position.
SEGMENT_NAMES = ["Hidden Prime", "Prime Stabil", "Standar", "Berkembang",
                 "Berisiko Tinggi", "Risiko Sangat Tinggi", "Ekstrem"]
SEGMENT_BANDS = ["Auto-Approve", "Auto-Approve", "Standard", "Enhanced Review",
                 "Enhanced Review", "Manual Review", "Manual Review"]
NOISE_NAME = "Anomali / Noise"
NOISE_BAND = "Manual Review"

# Payment status codes in key order 1..4; key 1 (Overdue) drives defaults.
PAYMENT_STATUS_CODES = ["Overdue", "Paid", "Partial", "Pending"]
OVERDUE_STATUS = 1
# Application status codes that always exist in the code table.
APPLICATION_STATUS_CODES = ["Approved", "Disbursed", "Rejected", "Submitted", "Under Review"]

# Algorithm names as they appear in cluster deliveries and comparisons.
PRIMARY_ALGORITHM = "UMAP + HDBSCAN"
KMEANS_ALGORITHM = "K-Means"

# Loan measures profiled per cluster, in display order.
VARS7 = ["credit_score", "dti_ratio", "pd_score", "approved_amount",
         "final_rate", "appraised_value", "tenor_months"]
# Clustering features: the seven measures followed by three ratios.
FEATURES = VARS7 + ["ltv", "approval_gap", "rate_per_risk"]
# Loan measures described column by column.
NUM9 = ["requested_amount", "approved_amount", "disbursed_amount", "tenor_months",
        "final_rate", "dti_ratio", "pd_score", "credit_score", "appraised_value"]

UNKNOWN = "Unknown"
