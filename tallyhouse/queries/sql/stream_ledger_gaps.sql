-- Once every entry has arrived, the open alerts are the gaps of the whole ledger.
-- uses: ledger_gaps
SELECT * FROM ledger_gaps
