SELECT event_id, o.option_label, o.option_id, o.value_label, o.value_id
FROM (SELECT event_id, unnest(option) AS o FROM raw_event)
