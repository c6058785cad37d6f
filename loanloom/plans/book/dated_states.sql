SELECT * FROM credit_states WHERE valid_from < coalesce(valid_to, 'infinity'::DATE)
