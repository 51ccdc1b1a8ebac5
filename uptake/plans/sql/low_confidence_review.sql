-- Prediction rows with confidence strictly below 0.5.
SELECT nwo, agent, predicted_naics, confidence, repo_description
FROM predictions WHERE confidence < 0.5 AND NOT isnan(confidence)
