-- uses: described_states
SELECT DISTINCT ON (credit_id, snapshot_date) * EXCLUDE (state_id, loaded_at)
FROM described_states
ORDER BY loaded_at DESC, state_id DESC
