"""Declared schemas of the tables the jobs read."""

REVIEWS_RAW = (
    "review_id BIGINT, rating DOUBLE, title STRING, text STRING, images ARRAY<STRING>, "
    "asin STRING, parent_asin STRING, user_id STRING, timestamp TIMESTAMP, "
    "helpful_vote INT, verified_purchase BOOLEAN"
)
REVIEWS_LEGACY = (
    "reviewerID STRING, asin STRING, overall DOUBLE, verified BOOLEAN, reviewTime STRING, "
    "reviewerName STRING, reviewText STRING, summary STRING, unixReviewTime BIGINT, "
    "vote STRING, style STRUCT<size: STRING, color: STRING>"
)
API_REQUESTS = (
    "request_id BIGINT, ts TIMESTAMP, endpoint STRING, method STRING, status_code INT, "
    "duration DOUBLE, error_type STRING, replica STRING, worker INT, logged_at TIMESTAMP"
)
BATCH_REQUESTS = "request_id BIGINT, received_at TIMESTAMP, client STRING, texts ARRAY<STRING>"
API_PREDICTIONS = (
    "prediction_id BIGINT, request_id BIGINT, position INT, ts TIMESTAMP, text STRING, "
    "verified_purchase BOOLEAN, label STRING, confidence DOUBLE, "
    "probabilities STRUCT<NEGATIF: DOUBLE, NEUTRE: DOUBLE, POSITIF: DOUBLE, SPAM: DOUBLE>, "
    "is_reliable BOOLEAN, model_name STRING"
)
REVIEW_FEEDBACK = (
    "id STRING, text STRING, predicted STRING, correct STRING, comment STRING, timestamp TIMESTAMP"
)
TRAINING_RUNS = (
    "run_id STRING, experiment STRING, run_name STRING, model_tag STRING, status STRING, "
    "start_time TIMESTAMP, end_time TIMESTAMP, imbalance STRING, n_train BIGINT, "
    "accuracy DOUBLE, f1_weighted DOUBLE, f1_macro DOUBLE, f1_negatif DOUBLE, f1_neutre DOUBLE, "
    "f1_positif DOUBLE, f1_spam DOUBLE, cv_f1_mean DOUBLE, cv_f1_std DOUBLE, has_model BOOLEAN"
)
MODEL_PROMOTIONS = (
    "promotion_id BIGINT, experiment STRING, model_name STRING, run_id STRING, "
    "f1_weighted DOUBLE, f1_macro DOUBLE, accuracy DOUBLE, f1_negatif DOUBLE, f1_neutre DOUBLE, "
    "f1_positif DOUBLE, f1_spam DOUBLE, stage STRING, promoted_at TIMESTAMP"
)
MODEL_TERMS = (
    "run_id STRING, term STRING, idf DOUBLE, coef_negatif DOUBLE, coef_neutre DOUBLE, "
    "coef_positif DOUBLE, coef_spam DOUBLE"
)
EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

ALL = {
    "reviews_raw": REVIEWS_RAW,
    "reviews_legacy": REVIEWS_LEGACY,
    "api_requests": API_REQUESTS,
    "batch_requests": BATCH_REQUESTS,
    "api_predictions": API_PREDICTIONS,
    "review_feedback": REVIEW_FEEDBACK,
    "training_runs": TRAINING_RUNS,
    "model_promotions": MODEL_PROMOTIONS,
    "model_terms": MODEL_TERMS,
    "embeddings": EMBEDDINGS,
}
