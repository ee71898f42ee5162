SELECT index_name, doc_id, time, country, lat, lon, sentiment, terms FROM legacy
