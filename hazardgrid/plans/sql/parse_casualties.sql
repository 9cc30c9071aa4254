-- uses: parties
SELECT record_id, casualty_text, stated_deaths AS deaths, stated_injuries AS injuries FROM parties
