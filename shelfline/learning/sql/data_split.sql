CASE WHEN known IS NULL THEN 'unlabelled' WHEN md5($1)[1] IN ('0', '1', '2') THEN 'test' ELSE 'train' END
