-- uses: dated_lines
SELECT statement_id,
       line_no,
       line_text,
       if(regexp_matches(
              line_text,
              '(?s)^.{10}[\t-\r\x85\pZ]+.*?[\t-\r\x85\pZ]+-?[0-9]{1,3}[.,][0-9]{2}[\t-\r\x85\pZ]+'
                  || '-?[0-9]{1,3}([\t-\r\x85\pZ.,][0-9]{3})*[.,][0-9]{2}$'),
          'bad_balance', 'no_match') AS reason
FROM dated_lines
WHERE parts.day = ''
