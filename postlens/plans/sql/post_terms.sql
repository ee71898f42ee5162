SELECT field, id, time, term FROM p_terms
