-- uses: compact_prediction_cache, parse_model_responses
WITH newest AS (
    SELECT p.target_column, input_key, predicted_value AS answer
    FROM parse_model_responses p JOIN model_calls USING (call_id)
    WHERE predicted_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.target_column, input_key ORDER BY called_at DESC, call_id DESC, entry_no DESC) = 1)
SELECT target_column, input_key, coalesce(answer, c.predicted_value) AS predicted_value,
       CASE WHEN c.input_key IS NULL THEN 'inserted'
            WHEN answer IS NOT NULL AND answer IS DISTINCT FROM c.predicted_value THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM compact_prediction_cache c FULL JOIN newest USING (target_column, input_key)
