SELECT target_column, input_key, min(predicted_value) AS predicted_value FROM prediction_cache GROUP BY ALL
