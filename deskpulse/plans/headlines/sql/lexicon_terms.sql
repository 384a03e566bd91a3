SELECT unnest(['surge', 'profit', 'gain', 'growth', 'success', 'ai', 'new']) AS term, 1 AS polarity
UNION ALL
SELECT unnest(['scandal', 'loss', 'lawsuit', 'drop', 'failure', 'layoff']), -1
