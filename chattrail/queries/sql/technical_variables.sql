-- Variables that the bot uses for its own plumbing.
SELECT unnest([
    'bodyLength', 'accessToken', 'responseCode', 'httpStatus', 'url', 'method', 'timeout', 'headers',
    'claveDerivacion', 'loop', 'index', 'counter', 'i', 'j', 'length']) AS name
