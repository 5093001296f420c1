-- Live records of custom type 2-4410001 created in 2025, one column per declared property.
SELECT id, list_filter(properties, lambda x: x.name = 'subscription_name')[1].value AS subscription_name, list_filter(properties, lambda x: x.name = 'plan')[1].value AS plan, list_filter(properties, lambda x: x.name = 'seats')[1].value AS seats, list_filter(properties, lambda x: x.name = 'renewal_date')[1].value AS renewal_date, list_filter(properties, lambda x: x.name = 'status')[1].value AS status, createdate FROM (SELECT *, CASE WHEN regexp_full_match(list_filter(properties, lambda x: x.name = 'createdate')[1].value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_cast(list_filter(properties, lambda x: x.name = 'createdate')[1].value || 'T00:00:00Z' AS TIMESTAMPTZ)) WHEN regexp_full_match(list_filter(properties, lambda x: x.name = 'createdate')[1].value, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?') THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(list_filter(properties, lambda x: x.name = 'createdate')[1].value, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN list_filter(properties, lambda x: x.name = 'createdate')[1].value ELSE list_filter(properties, lambda x: x.name = 'createdate')[1].value || 'Z' END AS TIMESTAMPTZ)) WHEN regexp_full_match(list_filter(properties, lambda x: x.name = 'createdate')[1].value, '[0-9]+') AND list_filter(properties, lambda x: x.name = 'createdate')[1].value::BIGINT <= 9223372036854775 THEN make_timestamp(list_filter(properties, lambda x: x.name = 'createdate')[1].value::BIGINT * 1000) END AS createdate FROM custom_records WHERE object_type = '2-4410001' AND NOT archived) WHERE createdate BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59.999999'
