SELECT Error.Message AS ErrorMessage, Error.ClassName AS ErrorClassName,
       Error.FileName AS ErrorFileName, frame.LineNumber AS LineNumber,
       frame.ClassName AS FrameClassName, frame.FileName AS FrameFileName,
       frame.MethodName AS MethodName, MachineName, Request.HostName AS RequestHostName,
       Request.Url AS RequestUrl, Request.HttpMethod AS RequestHttpMethod,
       Request.IpAddress AS RequestIpAddress, Request.QueryString['lac'] AS lac,
       Request.Headers['User-Agent'] AS user_agent, Request.Data['GEOIP_COUNTRY_CODE'] AS country
FROM (SELECT *, unnest(Error.StackTrace) AS frame FROM crash_reports)
