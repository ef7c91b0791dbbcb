-- The views of landing pages and funnel steps, each with its step's name.
SELECT *, CASE
    WHEN url IN ('/home', '/lander-1') THEN 'landing'
    WHEN url IN ('/products', '/cart', '/shipping') THEN url[2:]
    WHEN starts_with(url, '/product/') THEN 'product_page'
    WHEN url IN ('/billing', '/billing-2') THEN 'billing'
    WHEN url = '/thank-you-for-your-order' THEN 'thank_you'
END AS step
FROM {{dated_views}}
WHERE step IS NOT NULL
