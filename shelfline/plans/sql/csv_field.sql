nullif(r.fields[list_position(h.fields, '$1')], '')
